"""Suites on a sheet and tables built here: selection, isolation, storage, resume."""

from __future__ import annotations

import tempfile

import pytest

from parity.plans import suite
from parity.results import RESULT_SCHEMA
from parity.sources.files import DatasetLocator

SUITE = ("row_no bigint, run_flag string, testcase_name string, action string, source_format string, "
         "source_path string, target_format string, target_path string, sql_text string")

# A made-up suite covering every action, every disposition and a failing query.
ROWS = [
    (2, "Y", "rows", "RowCount", "parquet", "src", "PARQUET", "tgt", None),
    (3, "Y", "sql_rows", "RowCount", "parquet", "src", "parquet", "tgt", " select count(1) from table where k > 1 ; "),
    (4, "Y", "rows_returned", "ResultCount", "parquet", "src", "parquet", "tgt", "select k from table"),
    (5, "Y", "dups", "DupCount", "parquet", "src", "parquet", "tgt", "select k, count(*) from table group by k having count(*) > 1"),
    (6, "Y", "dups_no_sql", "DupCount", "parquet", "src", "parquet", "tgt", "  "),
    (7, "Y", "cols", "ColCount", "csv", "src", "parquet", "tgt", None),
    (8, "Y", "contract", "Schema", None, "cells", "parquet", "tgt", None),
    (9, "Y", "schemas", "SchemaDF", "parquet", "src", "parquet", "src", None),
    (10, "Y", "compare", "CompareTable", "parquet", "src", "parquet", "tgt", None),
    (11, "Y", "compare_sql", "CompareTable", "parquet", "src", "parquet", "tgt",
     "select k from table1 except select k from table -- keys"),
    (12, "Y", "bad_column", "RowCount", "parquet", "src", "parquet", "tgt", "select count(1) from table where nope > 0"),
    (13, "Y", "bad_action", "RowCnt", "parquet", "src", "parquet", "tgt", None),
    (14, "Y", "bad_format", "RowCount", "json", "src", "parquet", "tgt", None),
    (15, "Y", "no_target", "RowCount", "parquet", "src", None, None, None),
    (16, "N", "off", "RowCount", "parquet", "src", "parquet", "tgt", None),
    (17, "y", "lower", "RowCount", "parquet", "src", "parquet", "tgt", None),
    (18, " Y", "padded", "RowCount", "parquet", "src", "parquet", "tgt", None),
    (19, None, "blank", "RowCount", "parquet", "src", "parquet", "tgt", None),
    (20, "Y", "drop", "RowCount", "parquet", "src", "parquet", "tgt", "drop table tgt"),
]


@pytest.fixture(scope="module")
def world(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None)], "k bigint, v string") \
        .write.parquet(f"{folder}/src.parquet")
    spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k bigint, v string").write.parquet(f"{folder}/tgt.parquet")
    spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None)], "k bigint, v string") \
        .write.option("header", True).csv(f"{folder}/csv/src")
    cells = spark.createDataFrame([("contract", 1, "k", "LongType"), ("contract", 2, "v", "varchar(3)")],
                                  "sheet string, row_no bigint, cell_a string, cell_b string")
    locator = DatasetLocator({"parquet": folder, "csv": f"{folder}/csv"})
    return spark.createDataFrame(ROWS, SUITE), locator, cells, folder


def test_select_cases_dispositions(spark, world):
    sheet, _, _, _ = world
    got = {r.case_name: (r.disposition, r.sql) for r in suite.select_cases(sheet).collect()}
    assert set(got) == {r[2] for r in ROWS if r[1] == "Y"}
    assert got["dups_no_sql"][0] == "SKIPPED" and got["no_target"][0] == "SKIPPED"
    assert got["bad_action"][0] == "ERROR" and got["bad_format"][0] == "ERROR"
    assert got["contract"][0] == "RUN" and got["rows"][0] == "RUN"
    assert got["sql_rows"][1] == "select count(1) from table where k > 1"


def test_run_suite_statuses_and_isolation(spark, world):
    sheet, locator, cells, _ = world
    run = suite.run_suite(spark, sheet, locator, cells)
    status = {r.case_name: r.status for r in run.verdicts.collect()}
    assert status == {
        "rows": "FAIL", "sql_rows": "FAIL", "rows_returned": "FAIL", "dups": "FAIL", "dups_no_sql": "SKIPPED",
        "cols": "PASS", "contract": "PASS", "schemas": "PASS", "compare": "FAIL", "compare_sql": "FAIL",
        "bad_column": "ERROR", "bad_action": "ERROR", "bad_format": "ERROR", "no_target": "SKIPPED",
        "drop": "ERROR"}
    checks = {(r.case_name, r.check_name) for r in run.checks.collect()}
    assert ("contract", "contract_width") in checks and ("contract", "contract_types") in checks
    summary = suite.suite_summary(run.verdicts).collect()[0]
    assert (summary.total, summary.skipped, summary.ok) == (15, 2, False)
    assert summary.passed + summary.failed + summary.skipped + summary.errored == summary.total


def test_empty_suite_summary_is_ok(spark):
    empty = spark.createDataFrame([], suite.VERDICT_SCHEMA)
    r = suite.suite_summary(empty).collect()[0]
    assert (r.total, r.ok) == (0, True)


def test_results_rerun_replaces_only_its_run(spark, world):
    folder = world[3]
    path = f"{folder}/results"
    rows_a = spark.createDataFrame([("c", "row_count", "PASS", 1, 1, 0, None)], RESULT_SCHEMA)
    rows_b = spark.createDataFrame([("c", "row_count", "FAIL", 1, 2, -1, None)], RESULT_SCHEMA)
    suite.write_results(rows_a, path, "r1")
    suite.write_results(rows_b, path, "r2")
    suite.write_results(rows_b, path, "r2")
    stored = suite.read_results(spark, path, "run_id string, " + RESULT_SCHEMA)
    got = sorted((r.run_id, r.status) for r in stored.collect())
    assert got == [("r1", "PASS"), ("r2", "FAIL")]


def test_resume_runs_only_missing_cases_and_is_idempotent(spark, world):
    sheet, locator, cells, folder = world
    path = f"{folder}/verdicts"
    first = suite.select_cases(sheet).orderBy("row_no").collect()[:3]
    for case in first:
        verdict, _ = suite.run_cases(spark, [case], locator, cells)[0]
        suite.write_results(spark.createDataFrame([verdict], suite.VERDICT_SCHEMA), path, "r", ["row_no"])
    once = suite.resume_suite(spark, sheet, locator, cells, path, "r")
    twice = suite.resume_suite(spark, sheet, locator, cells, path, "r")
    full = suite.run_suite(spark, sheet, locator, cells).verdicts

    def as_set(df):
        return sorted((r.row_no, r.status) for r in df.collect())
    assert as_set(once) == as_set(twice) == as_set(full)


def test_sql_validation_needs_no_data(spark, world):
    sheet, locator, _, _ = world
    got = {r.case_name: r.valid for r in suite.validate_suite_sql(spark, sheet, locator).collect()}
    assert got["sql_rows"] and got["compare_sql"] and got["dups"]
    assert not got["bad_column"] and not got["drop"]


def test_evidence_previews_are_bounded_and_explain_failures(spark, world):
    sheet, locator, cells, _ = world
    run = suite.run_suite(spark, sheet, locator, cells, evidence=True)
    ev = run.evidence.collect()
    by_case = {}
    for r in ev:
        by_case.setdefault(r.case_name, []).append(r)
    assert all(len(v) <= 20 for v in by_case.values())
    compare = sorted(by_case["compare"], key=lambda r: r.rank)
    assert [r.rank for r in compare] == [1, 2]
    assert '"k":2' in compare[0].row and '"k":3' in compare[1].row
    assert "bad_column" not in by_case and "dups_no_sql" not in by_case


def test_command_line_runs_a_suite_and_stores_results(spark, world):
    from parity.cli import main
    sheet, _, cells, folder = world
    sheet.write.parquet(f"{folder}/suite_cases.parquet")
    cells.write.parquet(f"{folder}/contract_cells.parquet")
    code = main(["suite", "--tables", folder, "--csv-root", f"{folder}/csv", "--results", f"{folder}/cli-results",
                 "--run-id", "r9"])
    assert code == 1
    stored = spark.read.parquet(f"{folder}/cli-results")
    assert stored.where("run_id = 'r9'").select("case_name").distinct().count() == 15


def test_command_line_reads_suite_and_contracts_from_workbooks(spark, world):
    from parity.cli import main
    from tests.test_sources import _xlsx
    _, _, _, folder = world
    books = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def cell(ref, text):
        return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'
    header = ["Run", "TestcaseName", "Action", "SourceFormat", "SourceFilePath", "TargetFormat", "TargetFilePath", "SQL"]
    cases = [["Y", "rows", "RowCount", "parquet", "src", "parquet", "tgt", ""],
             ["Y", "contract", "Schema", "", "cells", "parquet", "tgt", ""],
             ["N", "off", "RowCount", "parquet", "src", "parquet", "tgt", ""]]
    rows_xml = []
    for r, values in enumerate([header] + cases, start=1):
        cells = "".join(cell(f"{chr(65 + i)}{r}", v) for i, v in enumerate(values) if v)
        rows_xml.append(f'<row r="{r}">{cells}</row>')
    _xlsx(f"{books}/suite.xlsx", {"Sheet1": "".join(rows_xml)})
    contract = "".join(f'<row r="{r}">{cell(f"A{r}", a)}{cell(f"B{r}", b)}</row>'
                       for r, (a, b) in enumerate([("k", "bigint"), ("v", "string")], start=1))
    _xlsx(f"{books}/contracts.xlsx", {"contract": contract})
    code = main(["suite", "--tables", folder, "--workbook", f"{books}/suite.xlsx",
                 "--contracts", f"{books}/contracts.xlsx", "--results", f"{books}/results", "--run-id", "w1"])
    stored = {(r.case_name, r.check_name): r.status for r in spark.read.parquet(f"{books}/results").collect()}
    assert code == 1
    assert stored == {("rows", "row_count"): "FAIL", ("contract", "contract_width"): "PASS",
                      ("contract", "contract_types"): "PASS"}
