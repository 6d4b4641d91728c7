"""Policy records held as XML text in a column (one extract file per row).

Each body is split into its ``<Policy>`` elements with a regular expression
(at any depth; the elements do not nest), and each element is parsed by
Spark's own XML parser (``from_xml``) against the declared two-field schema.
Everything stays in the JVM: per-row work, no Python, parallel by row.
The semantics are those of Spark's XML reader with ``rowTag`` Policy:
absent element NULL, empty element ``''``, text trimmed, leading zeros
kept, a repeated element keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICY_SCHEMA = "PolNumber string, LineOfBusiness string"

# One Policy element: an empty-element tag or a start tag through its end tag.
POLICY_ELEMENT = r"(?s)<Policy(?:\s[^>]*?)?(?:/>|>.*?</Policy>)"


def policy_fragments(body: Column) -> Column:
    """Array of the ``<Policy>`` elements of an XML text, in document order."""
    return F.regexp_extract_all(body, F.lit(POLICY_ELEMENT), 0)


def policy_elements(bodies: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per ``<Policy>`` element: ``PolNumber, LineOfBusiness`` (plus ``keep`` columns)."""
    keep = keep or []
    frags = bodies.select(*keep, F.explode(policy_fragments(F.col(body))).alias("__p"))
    parsed = frags.select(*keep, F.from_xml("__p", POLICY_SCHEMA).alias("__x"))
    return parsed.select(*keep, "__x.PolNumber", "__x.LineOfBusiness")


def _count(body: Column, xpath: str) -> Column:
    return F.xpath_int(body, F.lit(f"count({xpath})")).cast("bigint")


# XPath tests for a blank (space, tab, line feed, carriage return) at the start
# or end of a text node; the XPath string holds the characters themselves.
_WS = "' \t\n\r'"
_FIRST_BLANK = f"translate(substring(., 1, 1), {_WS}, '') = ''"
_LAST_BLANK = f"translate(substring(., string-length(.), 1), {_WS}, '') = ''"


def element_defects(body: Column) -> dict[str, Column]:
    """Per XML text, counts of Policy elements and of their data-quality defects.

    Evaluated with XPath inside the JVM; ``PolNumber`` and
    ``LineOfBusiness`` are judged on their last occurrence, as a reader
    keeps it.
    """
    last_pol = "PolNumber[last()]"
    return {
        "policies": _count(body, "//Policy"),
        "null_pol": _count(body, "//Policy[not(PolNumber)]"),
        "empty_pol": _count(body, f"//Policy[{last_pol}][normalize-space({last_pol}) = '']"),
        "padded_pol": _count(body, f"//Policy/{last_pol}[normalize-space(.) != '' and "
                                   f"(({_FIRST_BLANK}) or ({_LAST_BLANK}))]"),
        "null_lob": _count(body, "//Policy[not(LineOfBusiness)]"),
        "empty_lob": _count(body, "//Policy[LineOfBusiness][LineOfBusiness[last()] = '']"),
        "repeated_lob": _count(body, "//Policy[count(LineOfBusiness) > 1]"),
        "nested": _count(body, "//Policy") - _count(body, "/*/Policy"),
    }
