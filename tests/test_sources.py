"""Readers: XML text and files, CSV round trips, workbooks."""

from __future__ import annotations

import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from parity.sources.files import csv_scan, load_side, xml_scan
from parity.sources.xmltext import element_defects, policy_elements

# A made-up extract: padded and missing numbers, an empty and a repeated line
# of business, a nested policy, attributes and undeclared elements.
BODY = """<?xml version="1.0"?>
<Extract sys="x">
  <Policy seq="1"><PolNumber>  007 </PolNumber><LineOfBusiness>Home</LineOfBusiness><Agent code="A"/></Policy>
  <Policy><LineOfBusiness/></Policy>
  <Account><Holdings><Policy><PolNumber></PolNumber><LineOfBusiness>A</LineOfBusiness><LineOfBusiness>B</LineOfBusiness></Policy></Holdings></Account>
  <PolicyNote>not a policy</PolicyNote>
</Extract>"""


def test_policy_elements_from_text_match_the_file_reader(spark):
    bodies = spark.createDataFrame([(1, "a.xml", BODY)], "file_id bigint, file_name string, body string")
    from_text = sorted((tuple(r) for r in policy_elements(bodies).collect()), key=repr)
    assert from_text == sorted([("007", "Home"), (None, ""), ("", "B")], key=repr)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
    bodies.select("file_name", "body").write.partitionBy("file_name").text(folder)
    from_files = sorted((tuple(r) for r in xml_scan(spark, folder).collect()), key=repr)
    assert from_text == from_files


def test_element_defects(spark):
    bodies = spark.createDataFrame([(BODY,)], "body string")
    d = bodies.select(*[v.alias(k) for k, v in element_defects(F.col("body")).items()]).collect()[0]
    assert (d.policies, d.null_pol, d.empty_pol, d.padded_pol) == (3, 1, 1, 1)
    assert (d.null_lob, d.empty_lob, d.repeated_lob, d.nested) == (0, 1, 1, 1)


def test_csv_round_trip_keeps_text_nulls_and_commas(spark):
    # With Spark's default CSV options an empty string and NULL both read back as NULL.
    rows = [("1/2/2026 3:04", 31, "NA", "25-Jun", "a, b \"c\""), ("1/3/2026 0:00", None, None, None, "x")]
    df = spark.createDataFrame(rows, "ts string, age bigint, state string, band string, comments string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    df.write.option("header", True).csv(folder)
    back = csv_scan(spark, folder)
    assert dict(back.dtypes)["ts"] == "string" and dict(back.dtypes)["band"] == "string"
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted(rows, key=repr)


def test_unknown_format_is_an_error(spark):
    with pytest.raises(ValueError):
        load_side(spark, "json", "/nowhere")


def _xlsx(path, sheets):
    # A minimal made-up workbook: shared strings, inline strings, numbers and booleans.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                        f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml" Type="w"/>'
                        for i in range(len(sheets))) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t xml:space="preserve"> 007 {{2}}</t></si>'
                                            f'<si><r><t>rich</t></r><r><t> text</t></r><rPh sb="0" eb="1"><t>guide</t></rPh></si></sst>')
        for i, body in enumerate(sheets.values()):
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
