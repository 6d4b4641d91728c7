"""Keyed comparisons: classify every key of a pair and compare its latest rows.

Each side is first reduced to one row per key by a single aggregation
without windows or joins: the largest and the smallest compared-row struct
among the rows of the key's latest version (see :func:`reduce_latest`).
When they differ, the latest rows disagree and the key is *ambiguous*. The
reduced sides have one row per key and stay partitioned by it, so the full
outer join that classifies keys needs no further shuffle and has no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType
from pyspark.sql.window import Window

from parity.functions.columns import q
from parity.workspace import stored, work_dir

OUTCOMES = ["missing", "extra", "changed", "same", "ambiguous"]
# Up to so many keys are sent to every task to pick their rows.
MAX_SENT_KEYS = 2_000_000


def _descending(df: DataFrame, version: str) -> Column | None:
    """An expression that sorts ``version`` in reverse, or None for other types."""
    t = df.schema[version].dataType
    if isinstance(t, (TimestampType, TimestampNTZType, DateType)):
        # (epoch - version) is an interval that orders in reverse; no time zone involved.
        kind = "timestamp" if isinstance(t, TimestampType) else "timestamp_ntz"
        v = F.col(version).cast("timestamp_ntz") if isinstance(t, DateType) else F.col(version)
        return F.lit("1970-01-01 00:00:00").cast(kind) - v
    if isinstance(t, NumericType):
        return F.lit(0) - F.col(version)
    return None


def reduce_latest(df: DataFrame, keys: list[str], compared: list[str], version: str,
                  facts: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: ``keys, row`` (struct of compared columns of the
    latest version) and ``ambiguous`` (the latest rows disagree), then ``facts``,
    further aggregates over all rows of the key.

    One aggregation: ``max(struct(version, row))`` is the largest row of the
    latest version and ``min(struct(-version, row))`` the smallest; they
    differ exactly when the latest rows disagree. Both are partial
    aggregates, so a hot key is folded map-side, and the result stays
    partitioned by key for the join that follows.
    """
    facts = [value.alias(name) for name, value in (facts or {}).items()]
    row = F.struct(*[q(c) for c in compared])
    desc = _descending(df, version)
    if desc is None:
        if facts:
            raise ValueError(f"cannot add aggregates for versions of type {df.schema[version].dataType.simpleString()}")
        per_version = df.groupBy(*[q(k) for k in keys], q(version)).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
        latest = per_version.groupBy(*[q(k) for k in keys]).agg(F.max_by(F.struct("lo", "hi"), q(version)).alias("r"))
        return latest.select(*[q(k) for k in keys], F.col("r.lo").alias("row"),
                             (~F.col("r.lo").eqNullSafe(F.col("r.hi"))).alias("ambiguous"))
    best = df.groupBy(*[q(k) for k in keys]).agg(F.max(F.struct(q(version).alias("v"), row.alias("r"))).alias("hi"),
                                 F.min(F.struct(desc.alias("v"), row.alias("r"))).alias("lo"), *facts)
    return best.select(*[q(k) for k in keys], F.col("lo.r").alias("row"),
                       (~F.col("lo.r").eqNullSafe(F.col("hi.r"))).alias("ambiguous"), *best.columns[len(keys) + 2:])


def keyed_comparison(source: DataFrame, target: DataFrame, keys: list[str], compared: list[str],
                     version: str, facts: dict[str, Column] | None = None) -> DataFrame:
    """Classify each key on either side.

    Output: ``keys, outcome, changed_columns, s_row, t_row`` where the rows
    are the reduced structs of each side (NULL when the side lacks the key).
    Outcome is ``ambiguous`` when either side's latest rows disagree, else
    ``missing`` (source only), ``extra`` (target only), ``changed`` or
    ``same``; NULL equals NULL. Each of ``facts``, aggregates over a side's
    rows of the key, comes out as ``s_<name>`` and ``t_<name>``.
    """
    names = {"row": "row", "ambiguous": "amb", **{name: name for name in facts or {}}}
    s, t = (reduce_latest(side, keys, compared, version, facts).withColumnsRenamed({old: prefix + new for old, new in names.items()})
            for side, prefix in ((source, "s_"), (target, "t_")))
    joined = s.join(t, keys, "full_outer")
    both = F.col("s_row").isNotNull() & F.col("t_row").isNotNull()
    diffs = [F.when(~F.col("s_row")[c].eqNullSafe(F.col("t_row")[c]), F.lit(c)) for c in sorted(compared)]
    changed = F.array_compact(F.array(*diffs))
    amb = F.coalesce(F.col("s_amb"), F.lit(False)) | F.coalesce(F.col("t_amb"), F.lit(False))
    outcome = (F.when(amb, "ambiguous")
               .when(F.col("t_row").isNull(), "missing")
               .when(F.col("s_row").isNull(), "extra")
               .when(F.size(changed) > 0, "changed")
               .otherwise("same"))
    empty = F.array().cast("array<string>")
    return joined.select(
        *keys, outcome.alias("outcome"),
        F.when(both & ~amb & (F.size(changed) > 0), changed).otherwise(empty).alias("changed_columns"),
        "s_row", "t_row", *[side + name for name in facts or {} for side in ("s_", "t_")],
    )


def rows_of_keys(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose key is among those ``found``, which are distinct.

    Up to :data:`MAX_SENT_KEYS` found keys go to the rows, which then stay where they are.
    """
    found = found.select(*keys)
    return rows.join(F.broadcast(found) if found.count() <= MAX_SENT_KEYS else found, keys, "left_semi")


def attach_scalar(rows: DataFrame, scalar: DataFrame, name: str) -> DataFrame:
    """Attach the single value of a one-row aggregate ``scalar`` as column ``name``.

    ``rows`` must be a small, bounded frame (one row per column name or per
    outcome): the value is spread by an unpartitioned window over those
    few rows, without a join.
    """
    tag = "__parity_scalar"
    tagged = rows.withColumn(tag, F.lit(False)).unionByName(
        scalar.select(F.col(name)).withColumn(tag, F.lit(True)), allowMissingColumns=True)
    spread = F.max(F.when(F.col(tag), F.col(name))).over(Window.partitionBy())
    return tagged.withColumn(name, spread).where(~F.col(tag)).drop(tag)


def outcome_counts(comparison: DataFrame) -> DataFrame:
    """Keys per outcome; all five outcomes appear, 0 when empty."""
    spark = comparison.sparkSession
    all_outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    counts = comparison.groupBy("outcome").agg(F.count(F.lit(1)).cast("bigint").alias("keys"))
    # Five fixed labels: a bounded side, so the join is broadcast.
    return F.broadcast(all_outcomes).join(counts, "outcome", "left").fillna({"keys": 0})


def changed_column_counts(comparison: DataFrame, compared: list[str]) -> DataFrame:
    """Per compared column: changed keys naming it, and its share of matched keys."""
    spark = comparison.sparkSession
    matched = comparison.where(F.col("outcome").isin("changed", "same"))
    totals = matched.agg(F.count(F.lit(1)).alias("m"))
    per_col = (matched.where(F.col("outcome") == "changed")
               .select(F.explode("changed_columns").alias("column_name"))
               .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("changed_keys")))
    names = spark.createDataFrame([(c,) for c in compared], "column_name string")
    out = F.broadcast(names).join(per_col, "column_name", "left").fillna({"changed_keys": 0})
    out = attach_scalar(out, totals, "m")
    share = F.when(F.col("m") > 0, F.col("changed_keys") / F.col("m"))
    return out.select("column_name", "changed_keys", share.cast("double").alias("share"))


def duplicate_key_report(source: DataFrame, target: DataFrame,
                         keys: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Keys having more than one row on at least one side, with row counts
    and distinct full-row counts per side (NULL equal to NULL).

    Two aggregation levels: distinct full rows per key, then keys. Each
    level aggregates map-side first, so a hot key is folded before it moves.
    """
    names = list(keys)
    s = source.select(*[e[0].alias(n) for n, e in keys.items()],
                      F.struct(*[F.col(f"`{c}`") for c in source.columns]).alias("__r"), F.lit(True).alias("__src"))
    t = target.select(*[e[1].alias(n) for n, e in keys.items()],
                      F.struct(*[F.col(f"`{c}`") for c in target.columns]).alias("__r"), F.lit(False).alias("__src"))
    s = s.groupBy(*names, "__r", "__src").agg(F.count(F.lit(1)).alias("__n"))
    t = t.groupBy(*names, "__r", "__src").agg(F.count(F.lit(1)).alias("__n"))
    stacked = s.drop("__r").unionByName(t.drop("__r"))
    src = F.col("__src")
    by = stacked.groupBy(*names).agg(
        F.coalesce(F.sum(F.when(src, F.col("__n"))), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum(F.when(~src, F.col("__n"))), F.lit(0)).cast("bigint").alias("target_rows"),
        F.count_if(src).cast("bigint").alias("source_distinct"),
        F.count_if(~src).cast("bigint").alias("target_distinct"),
    )
    return by.where((F.col("source_rows") > 1) | (F.col("target_rows") > 1))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``.

    Implemented as ``min`` over a struct whose leading fields are the sort
    keys, so each key is reduced by a partial aggregate (no window, no
    sort of a hot key's rows in one task). Identical rows give one.
    """
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(f"`{c}`").alias(c) for c in others])
    best = df.groupBy(*[q(k) for k in keys]).agg(F.min(ranked).alias("__best"))
    return best.select(*[q(k) for k in keys], *[F.col("__best")[c].alias(c) for c in others]).select(*[q(c) for c in df.columns])


def matching_pair_counts(source: DataFrame, target: DataFrame, keys: list[str],
                         values: list[str], fold) -> DataFrame:
    """Count, per value column, the (source row, target row) pairs of equal key
    whose values are unequal as stored but equal after ``fold`` (cosmetic) and
    those unequal even then (real). NULL equals NULL.

    A key with one row on each side is compared at once, in one row for all
    columns. Only the other keys' rows are split by column and counted per value.
    """
    def single(df, side):
        row = F.struct(*[F.col(c).cast("string").alias(c) for c in values])
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{side}_n"), F.max(row).alias(f"{side}_row"))

    def kind(c):
        s, t = F.col("s_row")[c], F.col("t_row")[c]
        return F.when(s.eqNullSafe(t), "same").when(fold(s).eqNullSafe(fold(t)), "cosmetic").otherwise("real")
    one = (F.col("s_n") == 1) & (F.col("t_n") == 1)
    spark = source.sparkSession
    compared = stored(single(source, "s").join(single(target, "t"), keys).select(
        *keys, one.alias("one"), *[F.when(one, kind(c)).alias(f"kind_{i}") for i, c in enumerate(values)]), work_dir(spark, "pairs"))
    counts = [F.count_if(F.col(f"kind_{i}") == k).alias(f"{k}_{i}") for i in range(len(values)) for k in ("cosmetic", "real")]
    by_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"cosmetic_{i}").alias("cosmetic_pairs"), F.col(f"real_{i}").alias("real_pairs"))
                          for i, c in enumerate(values)])
    singles = compared.agg(*counts).select(F.inline(by_column))
    repeated = compared.where(~F.col("one"))
    rest = _repeated_pair_counts(rows_of_keys(source, repeated, keys), rows_of_keys(target, repeated, keys), keys, values, fold)
    return singles.unionByName(rest).groupBy("column_name").agg(
        F.sum("cosmetic_pairs").alias("cosmetic_pairs"), F.sum("real_pairs").alias("real_pairs"))


def _repeated_pair_counts(source: DataFrame, target: DataFrame, keys: list[str],
                          values: list[str], fold) -> DataFrame:
    """:func:`matching_pair_counts` of keys with any number of rows.

    Pairs are never materialized: each side is aggregated to counts per
    ``(key, value, folded value)``; pair counts are sums of count products
    over one equi-join of those aggregates on the folded value.
    """
    def long(df):
        return df.select(*keys, F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw")) for c in values
        ])).alias("kv")).select(*keys, "kv.column_name", "kv.raw")

    s, t = long(source), long(target)
    sa = s.groupBy("column_name", *keys, "raw", fold(F.col("raw")).alias("norm")).agg(F.count(F.lit(1)).alias("cs"))
    ta = t.groupBy("column_name", *keys, "raw", fold(F.col("raw")).alias("norm")).agg(F.count(F.lit(1)).alias("ct"))
    # One join on the folded value: every joined pair is equal after folding,
    # and equal as stored when the raw values agree too.
    cond = [sa["column_name"] == ta["column_name"]] + [sa[k] == ta[k] for k in keys] \
        + [sa["norm"].eqNullSafe(ta["norm"])]
    pairs = F.col("cs") * F.col("ct")
    sums = sa.join(ta, cond, "inner").groupBy(sa["column_name"]).agg(
        F.sum(F.when(sa["raw"].eqNullSafe(ta["raw"]), pairs).otherwise(0)).alias("raw_eq"),
        F.sum(pairs).alias("norm_eq"))

    sk = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("cs"))
    tk = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("ct"))
    total = sk.join(tk, keys, "inner").agg(F.coalesce(F.sum(F.col("cs") * F.col("ct")), F.lit(0)).alias("total"))
    spark = source.sparkSession
    names = spark.createDataFrame([(c,) for c in values], "column_name string")
    out = F.broadcast(names).join(sums, "column_name", "left")
    out = attach_scalar(out, total, "total")
    raw_eq = F.coalesce(F.col("raw_eq"), F.lit(0))
    norm_eq = F.coalesce(F.col("norm_eq"), F.lit(0))
    return out.select("column_name",
                      (norm_eq - raw_eq).cast("bigint").alias("cosmetic_pairs"),
                      (F.col("total") - norm_eq).cast("bigint").alias("real_pairs"))
