"""Count checks: rows, duplicate groups, and counts returned by user SQL.

Row and group counts stay inside the plan: each side is reduced by a
partial (map-side) aggregate, the two one-row results are stacked and folded,
and only the verdict row reaches the caller.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.columns import q
from parity.functions.sqlbind import bind_sql
from parity.results import ERROR, count_verdict, fixed_verdict, paired_values


def row_count(df: DataFrame) -> DataFrame:
    """One row ``v``: all rows, repeats and all-NULL rows included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("v"))


def row_count_check(source: DataFrame, target: DataFrame, name: str = "pair") -> DataFrame:
    """PASS when both sides hold the same number of rows.

    ``detail`` flags empty inputs, since two empty sides reconcile trivially.
    """
    pair = paired_values(row_count(source), row_count(target))
    detail = (F.when((F.col("s") == 0) & (F.col("t") == 0), F.lit("both sides empty"))
              .when(F.col("s") == 0, F.lit("source empty"))
              .when(F.col("t") == 0, F.lit("target empty")))
    return count_verdict(pair, name, "row_count", detail)


def duplicate_groups(df: DataFrame, keys: list[str] | None = None, sql: str | None = None,
                     spark: SparkSession | None = None) -> DataFrame:
    """Groups of rows sharing ``keys`` (NULL is a value) with their size ``n >= 2``
    (``n_rows`` if a key is named ``n``).

    With ``sql`` instead of keys, the user's duplicate-finding query is run
    with ``table`` bound to ``df`` and its rows are returned as they are.
    """
    if sql is not None:
        return bind_sql(spark or df.sparkSession, sql, table=df)
    keys = keys if keys is not None else df.columns
    taken = {k.lower() for k in keys}
    size = next(name for name in ("n", "n_rows", *(f"n_rows_{i}" for i in range(len(keys)))) if name not in taken)
    return df.groupBy(*[q(k) for k in keys]).agg(F.count(F.lit(1)).alias(size)).where(F.col(size) > 1)


def duplicate_count_check(source: DataFrame, target: DataFrame, name: str = "pair",
                          keys: list[str] | None = None, sql: str | None = None) -> DataFrame:
    """Count duplicate *groups* (not surplus rows) on each side; PASS when equal.

    Equal non-zero counts pass: the check compares the two sides, it does not
    demand that either side be free of duplicates.
    """
    spark = source.sparkSession
    s = row_count(duplicate_groups(source, keys, sql, spark))
    t = row_count(duplicate_groups(target, keys, sql, spark))
    return count_verdict(paired_values(s, t), name, "duplicate_count")


def _count_value(result: DataFrame) -> int | None:
    """The count a user query returns: column ``count(1)`` if present, else the only column.

    The result must have exactly one row; a bounded ``limit(2)`` is all that
    reaches the driver.
    """
    cols = result.columns
    if "count(1)_2" in cols:  # repeated names are numbered when the query is bound
        raise ValueError("count query returns several columns count(1)")
    if "count(1)" in cols:
        col = "count(1)"
    elif len(cols) == 1:
        col = cols[0]
    else:
        raise ValueError(f"count query returns {len(cols)} columns and none is count(1)")
    rows = result.select(F.col(f"`{col}`").cast("bigint")).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"count query returns {'no' if not rows else 'several'} rows")
    return rows[0][0]


#: Parameters of Spark's error conditions that name the row or setting at fault; which bad row a run meets first varies.
ROW_PARAMETERS = ("expression", "value", "indexValue", "arraySize", "ansiConfig", "config")


def error_detail(exc: Exception) -> str:
    """One line of text for an exception, the same on every run of the same failing case.

    Spark's errors are told by their condition and its parameters. Their full
    messages also hold plans, names of temporary views and values of whichever row
    failed first.
    """
    condition = exc.getCondition() if isinstance(exc, PySparkException) else None
    if condition is None:
        return f"{type(exc).__name__}: {' '.join(str(exc).split())}"
    told = {k: " ".join(v.split()) for k, v in (exc.getMessageParameters() or {}).items() if k not in ROW_PARAMETERS}
    return f"{type(exc).__name__}: {condition}" + "".join(f", {k} {v}" for k, v in sorted(told.items()))


def sql_count_check(source: DataFrame, target: DataFrame, sql: str, name: str = "pair") -> DataFrame:
    """Compare the count a user query returns on the source and on the target.

    PASS when the values are equal (NULL equals NULL). A query that fails,
    returns other than one row, or has several columns none named
    ``count(1)`` gives ERROR with NULL values.
    """
    spark = source.sparkSession
    try:
        s_val = _count_value(bind_sql(spark, sql, table=source))
        t_val = _count_value(bind_sql(spark, sql, table=target))
    except Exception as exc:
        return fixed_verdict(spark, name, "sql_count", ERROR, detail=error_detail(exc))
    pair = spark.createDataFrame([(s_val, t_val)], "s bigint, t bigint")
    return count_verdict(pair, name, "sql_count")


def sql_cardinality_check(source: DataFrame, target: DataFrame, sql: str,
                          name: str = "pair") -> DataFrame:
    """Compare how many rows a user query returns on each side, whatever their values.

    The row counts are taken inside one Spark plan per side; the values in
    the rows do not matter. A failing query gives ERROR.
    """
    spark = source.sparkSession
    try:
        s = row_count(bind_sql(spark, sql, table=source))
        t = row_count(bind_sql(spark, sql, table=target))
        row = paired_values(s, t).collect()[0]
    except Exception as exc:
        return fixed_verdict(spark, name, "result_count", ERROR, detail=error_detail(exc))
    pair = spark.createDataFrame([(row["s"], row["t"])], "s bigint, t bigint")
    return count_verdict(pair, name, "result_count")
