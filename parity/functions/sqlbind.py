"""Binding user-written SQL to the sides of a pair.

User SQL reads ``table`` (the side under test, or the target when both sides
are bound) and ``table1`` (the source). Each side is registered under a
unique temporary view and the user's text is wrapped as the body of a query
whose common table expressions give those names::

    WITH `table` AS (SELECT * FROM <view>) SELECT q.* FROM (
    <user sql>
    ) AS q

The text stays on its own lines, so a trailing ``-- comment`` cannot swallow
the closing parenthesis, a nested ``WITH`` keeps working, and anything that is
not a single query (``DROP TABLE ...``, two statements) fails to parse instead
of running. ``q`` is a name the text can't know, so text that closes the bracket
and opens another doesn't resolve. Braces are never interpreted, unlike ``spark.sql(text, **frames)``.
The views are dropped as soon as the query is analyzed, so nothing stays
bound for later queries. Suite SQL is trusted input; this is not a sandbox.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession


def clean_statement(sql: str | None) -> str | None:
    """Trim surrounding white space and one trailing semicolon; blank is None."""
    if sql is None:
        return None
    text = sql.strip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    return text or None


def _strip_trailing_comment_semicolon(text: str) -> str:
    # A statement may end with ';' followed only by a line comment.
    return re.sub(r";\s*(--[^\n]*)?\s*$", lambda m: (m.group(1) or ""), text)


def bind_sql(spark: SparkSession, sql: str, **sides: DataFrame) -> DataFrame:
    """Analyze ``sql`` with each keyword argument bound as a table name.

    Returns the analyzed (lazy) result; analysis errors such as unknown
    columns or a statement that is not a query raise immediately.
    """
    text = clean_statement(sql)
    if text is None:
        raise ValueError("empty SQL")
    text = _strip_trailing_comment_semicolon(text)
    token = uuid.uuid4().hex
    views = {}
    try:
        for name, frame in sides.items():
            view = f"parity_{name}_{token}"
            frame.createOrReplaceTempView(view)
            views[name] = view
        ctes = ", ".join(f"`{name}` AS (SELECT * FROM `{view}`)" for name, view in views.items())
        wrapped = f"WITH {ctes} SELECT q_{token}.* FROM (\n{text}\n) AS q_{token}"
        return unique_columns(spark.sql(wrapped))
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def unique_columns(df: DataFrame) -> DataFrame:
    """Rename repeated output names by position (``x``, ``x_2``, ...)."""
    counts = Counter(df.columns)
    if all(n == 1 for n in counts.values()):
        return df
    seen: Counter = Counter()
    names = []
    for c in df.columns:
        seen[c] += 1
        names.append(c if seen[c] == 1 else f"{c}_{seen[c]}")
    return df.toDF(*names)


def sql_each_side(spark: SparkSession, source: DataFrame, target: DataFrame,
                  sql: str) -> tuple[DataFrame, DataFrame]:
    """Run one query twice: with ``table`` bound to the source, then to the target."""
    return bind_sql(spark, sql, table=source), bind_sql(spark, sql, table=target)


def sql_compare_rows(spark: SparkSession, source: DataFrame, target: DataFrame,
                     sql: str) -> DataFrame:
    """Run one query over both sides: ``table1`` the source, ``table`` the target.

    Every returned row is a discrepancy.
    """
    return bind_sql(spark, sql, table1=source, table=target)
