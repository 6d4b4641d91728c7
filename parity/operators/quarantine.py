"""Validate rows against declared column types and split good rows from bad.

The declared types come from a contract (see ``schemas.contract_table``).
Each declared column present in the data gets a validity test built from
Spark expressions; a row whose value cannot take its column's declared type
is quarantined with the sorted names of its failing columns. One pass
writes both outcomes, partitioned by verdict.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from parity.functions.text import amount_is_valid, date_is_valid, int32_is_valid
from parity.workspace import read_stored

# Integer ranges of the integral base types.
INTEGRAL_RANGES = {
    "byte": (-(2 ** 7), 2 ** 7 - 1),
    "short": (-(2 ** 15), 2 ** 15 - 1),
    "integer": (-(2 ** 31), 2 ** 31 - 1),
    "long": (-(2 ** 63), 2 ** 63 - 1),
}


def _decimal_shape(declared: str) -> tuple[int, int]:
    m = re.search(r"\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", declared or "")
    if not m:
        return 10, 0
    return int(m.group(1)), int(m.group(2) or 0)


def validity(col: Column, actual: DataType, base_type: str, declared: str) -> Column | None:
    """A Column that is true when the value can take the declared type (NULL always can).

    Returns None when the declared type puts no constraint on the column.
    """
    text = isinstance(actual, StringType)
    if base_type == "decimal":
        p, s = _decimal_shape(declared)
        if text:
            return amount_is_valid(col, p, s)
        return col.isNull() | col.try_cast(f"decimal({p},{s})").isNotNull()
    if base_type == "date":
        return date_is_valid(col) if text else None
    if base_type in INTEGRAL_RANGES:
        if base_type == "integer":
            return int32_is_valid(col)
        lo, hi = INTEGRAL_RANGES[base_type]
        as_long = F.trim(col.cast("string")).try_cast("bigint")
        return col.isNull() | as_long.between(lo, hi)
    if base_type in ("timestamp", "timestamp_ntz") and text:
        return col.isNull() | F.try_to_timestamp(col).isNotNull()
    if base_type in ("double", "float") and text:
        return col.isNull() | F.trim(col).try_cast("double").isNotNull()
    if base_type == "boolean" and text:
        return col.isNull() | F.lower(F.trim(col)).isin("true", "false")
    return None


def flag_rows(df: DataFrame, contract_rows: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``bad_columns`` (sorted names of columns whose value fails its
    declared type) and ``reasons`` (one text per failing column).

    ``contract_rows`` holds ``(column_name, declared_type, base_type)``;
    names the data lacks are ignored.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    tests = {}
    for name, declared, base in contract_rows:
        if name in types:
            v = validity(F.col(f"`{name}`"), types[name], base, declared)
            if v is not None:
                tests[name] = v
    declared = {name: text for name, text, _ in contract_rows}
    none = F.array().cast("array<string>")
    bad = F.array_compact(F.array(*[F.when(~tests[n], F.lit(n)) for n in sorted(tests)])) if tests else none
    reasons = F.array_compact(F.array(*[F.when(~tests[n], F.lit(f"{n}: value cannot take {declared[n]}"))
                                        for n in sorted(tests)])) if tests else none
    return df.withColumn("bad_columns", bad).withColumn("reasons", reasons)


def quarantine(df: DataFrame, contract_rows: list[tuple[str, str, str]], out_path: str) -> DataFrame:
    """Write ``df`` to ``out_path`` split by ``verdict`` (``clean`` or
    ``quarantine``) in one pass; returns the quarantined rows read back."""
    flagged = flag_rows(df, contract_rows)
    verdict = F.when(F.size("bad_columns") > 0, "quarantine").otherwise("clean")
    # A new folder: the write fails rather than replace anything already at out_path.
    flagged.withColumn("verdict", verdict).write.mode("error").partitionBy("verdict").parquet(out_path)
    spark = df.sparkSession
    bad = read_stored(spark, f"{out_path.rstrip('/')}/verdict=quarantine", flagged.schema)
    return spark.createDataFrame([], flagged.schema) if bad is None else bad
