"""Column profiles of each side of a pair.

Each profile is one aggregate pass per side over all profiled columns
(``agg`` with one expression per column), unpivoted afterwards, so a wide
table is scanned once and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, TimestampNTZType, TimestampType
from pyspark.sql.window import Window

from parity.operators.keyed import attach_scalar


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _unpivot_struct(df: DataFrame, ids: list[str], per_column: dict[str, Column]) -> DataFrame:
    """Turn one row of per-column structs into one row per column."""
    arr = F.array(*[F.struct(F.lit(name).alias("column_name"), expr.alias("p")) for name, expr in per_column.items()])
    return df.select(*ids, F.inline(arr))


def null_profile(df: DataFrame, dataset: str, side: str) -> DataFrame:
    """Per column: rows, NULLs, blank strings and ``NA`` texts (0 for non-strings)."""
    aggs = {}
    for f in df.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, StringType):
            blanks = F.count_if(c.rlike(r"^\s*$"))
            na = F.count_if(F.trim(c) == "NA")
        else:
            blanks = na = F.lit(0)
        aggs[f.name] = F.struct(F.count_if(c.isNull()).cast("bigint").alias("nulls"),
                                blanks.cast("bigint").alias("blanks"), na.cast("bigint").alias("na_text"))
    one = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 *[e.alias(f"__{i}") for i, e in enumerate(aggs.values())])
    per = {name: F.col(f"__{i}") for i, name in enumerate(aggs)}
    long = _unpivot_struct(one, ["rows"], per)
    return long.select(F.lit(dataset).alias("dataset"), F.lit(side).alias("side"), "column_name", "rows",
                       "p.nulls", "p.blanks", "p.na_text")


def _as_text(c: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, DecimalType):
        return c.cast("string")
    return c.cast("string")


def column_profile(df: DataFrame, side: str) -> DataFrame:
    """Per column: exact distinct non-NULL values, minimum and maximum as text.

    Minimum and maximum follow the column's own order (binary UTF-8 for
    strings) and come from one plain aggregate pass. Distinct counts come
    from the values unpivoted to ``(column, text)`` pairs and deduplicated
    by one shuffle (map-side first), instead of one distinct aggregate per
    column; the text form of a value is unique per type, so counts agree.
    """
    fields = df.schema.fields
    bounds = df.agg(*[F.struct(_as_text(F.min(_q(f.name)), f.dataType).alias("lo"),
                               _as_text(F.max(_q(f.name)), f.dataType).alias("hi")).alias(f"__{i}")
                      for i, f in enumerate(fields)])
    bounds = _unpivot_struct(bounds, [], {f.name: F.col(f"__{i}") for i, f in enumerate(fields)})
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _q(f.name).cast("string").alias("v"))
                      for f in fields])
    distinct = (df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values")))
    out = bounds.join(distinct, "column_name", "left")
    return out.select(F.lit(side).alias("side"), "column_name",
                      F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                      F.col("p.lo").alias("min_value"), F.col("p.hi").alias("max_value"))


def text_length_profile(df: DataFrame, side: str, columns: list[str]) -> DataFrame:
    """Per text column: non-NULL values, longest and total length in code
    points, and values longer than 1,000 code points."""
    per = {}
    for c in columns:
        n = F.length(_q(c))
        per[c] = F.struct(F.count(_q(c)).cast("bigint").alias("non_null"),
                          F.max(n).cast("bigint").alias("max_chars"),
                          F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_chars"),
                          F.count_if(n > 1000).cast("bigint").alias("over_1000"))
    one = df.agg(*[e.alias(f"__{i}") for i, e in enumerate(per.values())])
    long = _unpivot_struct(one, [], {c: F.col(f"__{i}") for i, c in enumerate(per)})
    return long.select(F.lit(side).alias("side"), "column_name", "p.non_null", "p.max_chars",
                       "p.total_chars", "p.over_1000")


def value_frequency_diff(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and value (NULL a value): rows on each side, where they differ.

    Both sides are unpivoted to ``(column, value)`` and folded by one
    aggregation with map-side combine.
    """
    def long(df: DataFrame, is_src: bool) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
                        for c in columns])
        return df.select(F.inline(arr)).withColumn("__src", F.lit(is_src))

    stacked = long(source, True).unionByName(long(target, False))
    by = stacked.groupBy("column_name", "value").agg(
        F.count_if(F.col("__src")).cast("bigint").alias("source_rows"),
        F.count_if(~F.col("__src")).cast("bigint").alias("target_rows"))
    return by.withColumn("diff", F.col("source_rows") - F.col("target_rows")).where(F.col("diff") != 0)


def approx_distinct(df: DataFrame, columns: dict[str, Column], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values per column, in one pass.

    Values are unpivoted to ``(column, text)`` and one sketch per column is
    kept, so each task holds one small sketch per column and only sketches
    are shuffled. With ``rsd=0.01`` the relative standard error is 1%, so an
    estimate lies within 5% of the exact count with overwhelming probability.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), e.cast("string").alias("x"))
                      for n, e in columns.items()])
    est = df.select(F.inline(pairs)).groupBy("column_name").agg(
        F.approx_count_distinct("x", rsd).cast("double").alias("v"))
    names = df.sparkSession.createDataFrame([(n,) for n in columns], "column_name string")
    # One row per requested column, 0 when a column holds only NULLs.
    return F.broadcast(names).join(est, "column_name", "left").fillna({"v": 0.0})


def approx_quantiles(df: DataFrame, value: Column, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a numeric column (Greenwald-Khanna sketch).

    The rank error is at most ``n / accuracy``; NULLs are ignored.
    """
    one = df.agg(F.percentile_approx(value.cast("double"), [float(q) for q in qs], accuracy).alias("v"))
    arr = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("premium"))
    return one.select(F.inline(arr))


def top_keys(df: DataFrame, key: Column, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most rows (ties by key ascending) and their share.

    Counts are a map-side aggregate; the top-k is Spark's distributed
    ``TakeOrderedAndProject`` (each task keeps its best ``k``). NULL keys
    are not ranked but count in the denominator.
    """
    total = df.agg(F.count(F.lit(1)).alias("all_rows"))
    counts = df.select(key.alias("key")).where(F.col("key").isNotNull()) \
        .groupBy("key").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("key").asc()).limit(k)
    top = attach_scalar(top, total, "all_rows")
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("key").asc())).cast("int")
    return top.select(rank.alias("rank"), "key", "rows", (F.col("rows") / F.col("all_rows")).alias("share"))


def distribution_drift(source: DataFrame, target: DataFrame, columns: list[str], smoothing: float = 0.5) -> DataFrame:
    """Population stability index per column between the sides' value distributions.

    ``PSI = sum over values of (p_s - p_t) * ln(p_s / p_t)``, with value
    shares smoothed by ``smoothing`` rows so a value absent on one side stays
    finite. NULL is a value. Computed from one stacked aggregation of
    ``(column, value)`` counts; 0 means identical distributions, and values
    above about 0.25 are usually read as a material shift.
    """
    def long(df: DataFrame, is_src: bool) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
                        for c in columns])
        return df.select(F.inline(arr)).withColumn("__src", F.lit(is_src))

    counts = long(source, True).unionByName(long(target, False)).groupBy("column_name", "value").agg(
        F.count_if(F.col("__src")).alias("s"), F.count_if(~F.col("__src")).alias("t"))
    # One row per column: bounded by the number of columns, so it is broadcast.
    totals = counts.groupBy("column_name").agg(F.sum("s").alias("ns"), F.sum("t").alias("nt"),
                                               F.count(F.lit(1)).alias("k"))
    joined = counts.join(F.broadcast(totals), "column_name")
    ps = (F.col("s") + smoothing) / (F.col("ns") + smoothing * F.col("k"))
    pt = (F.col("t") + smoothing) / (F.col("nt") + smoothing * F.col("k"))
    terms = joined.select("column_name", ((ps - pt) * F.log(ps / pt)).alias("term"), "s", "t")
    return terms.groupBy("column_name").agg(
        F.sum("term").cast("double").alias("psi"),
        F.count(F.lit(1)).cast("bigint").alias("values"),
        F.sum("s").cast("bigint").alias("source_rows"),
        F.sum("t").cast("bigint").alias("target_rows"))
