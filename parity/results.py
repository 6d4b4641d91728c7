"""The verdict table shared by all checks.

One row per check: ``case_name, check_name, status, source_value,
target_value, diff_count, detail``. ``status`` is PASS, FAIL, SKIPPED or
ERROR. For count checks ``diff_count`` is source minus target; for other
checks it is the number of offending rows or columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_COLUMNS = [
    "case_name",
    "check_name",
    "status",
    "source_value",
    "target_value",
    "diff_count",
    "detail",
]

RESULT_SCHEMA = (
    "case_name string, check_name string, status string, source_value bigint, "
    "target_value bigint, diff_count bigint, detail string"
)

PASS, FAIL, SKIPPED, ERROR = "PASS", "FAIL", "SKIPPED", "ERROR"


def _text(value: str | Column | None) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(value).cast("string")


def count_verdict(pair: DataFrame, case_name: str, check_name: str,
                  detail: str | Column | None = None) -> DataFrame:
    """Turn a one-row frame of counts ``s`` and ``t`` into a verdict row.

    PASS when the two numbers are equal (NULL equals NULL), else FAIL.
    """
    s, t = F.col("s").cast("bigint"), F.col("t").cast("bigint")
    return pair.select(
        F.lit(case_name).alias("case_name"),
        F.lit(check_name).alias("check_name"),
        F.when(s.eqNullSafe(t), F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
        s.alias("source_value"),
        t.alias("target_value"),
        (s - t).alias("diff_count"),
        _text(detail).alias("detail"),
    )


def zero_verdict(offending: DataFrame, case_name: str, check_name: str,
                 detail: str | Column | None = None) -> DataFrame:
    """Turn a one-row frame with an offending count ``n`` into a verdict row.

    PASS when ``n`` is 0; the compared values are NULL.
    """
    n = F.col("n").cast("bigint")
    return offending.select(
        F.lit(case_name).alias("case_name"),
        F.lit(check_name).alias("check_name"),
        F.when(n == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
        F.lit(None).cast("bigint").alias("source_value"),
        F.lit(None).cast("bigint").alias("target_value"),
        n.alias("diff_count"),
        _text(detail).alias("detail"),
    )


def fixed_verdict(spark: SparkSession, case_name: str, check_name: str, status: str,
                  source_value: int | None = None, target_value: int | None = None,
                  diff_count: int | None = None, detail: str | None = None) -> DataFrame:
    """A verdict row decided without a data job (for SKIPPED and ERROR cases)."""
    return spark.createDataFrame(
        [(case_name, check_name, status, source_value, target_value, diff_count, detail)],
        RESULT_SCHEMA,
    )


def paired_values(source_value: DataFrame, target_value: DataFrame) -> DataFrame:
    """Combine two one-row frames holding a column ``v`` into one row ``(s, t)``.

    Both sides are stacked and folded by one global aggregate, so the plan
    needs no join and each side keeps its own partial aggregation.
    """
    stacked = source_value.select(F.lit(True).alias("_src"), F.col("v")).unionByName(
        target_value.select(F.lit(False).alias("_src"), F.col("v"))
    )
    return stacked.agg(
        F.max(F.when(F.col("_src"), F.col("v"))).alias("s"),
        F.max(F.when(~F.col("_src"), F.col("v"))).alias("t"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames of one shape by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
