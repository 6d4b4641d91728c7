"""Explaining the gap between two totals by causes that don't overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.text import parse_amount
from parity.plans.policy import load, trimmed_key


def _per_key(rows: DataFrame, side: str) -> DataFrame:
    """One row for each key with its rows, their total, and the amount of its current row.

    The current row has the newest version; of several, one with an amount goes
    first, then the greatest.
    """
    by = rows.groupBy("key").agg(F.count("*").alias("rows"), F.coalesce(F.sum("amount"), F.lit(0)).alias("total"), F.max(F.struct("version", "amount")).alias("current"))
    return by.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("rows", "total")], F.col("current.amount").alias(f"{side}_amount"))


def measure_bridge(source: DataFrame, target: DataFrame) -> DataFrame:
    """Leads from the source's total to the target's in ten steps: ``step``, ``items``, ``amount``.

    Both sides have ``key``, ``version`` and ``amount`` (null counts as 0).
    Source rows without a key are a step of their own. The first nine amounts
    add up to the last.
    """
    keyless = source.where(F.col("key").isNull()).agg(F.count("*").alias("rows"), F.sum("amount").alias("total"))
    s, t = _per_key(source.where(F.col("key").isNotNull()), "s"), _per_key(target, "t")
    both = s.join(t, "key", "full_outer")
    in_s, in_t = F.col("s_rows").isNotNull(), F.col("t_rows").isNotNull()
    has_s, has_t = F.col("s_amount").isNotNull(), F.col("t_amount").isNotNull()
    s_amount, t_amount = (F.coalesce(c, F.lit(0)) for c in ("s_amount", "t_amount"))
    # each step as the keys it takes in, the items that a key counts for, and its amount
    steps: dict[str, tuple[Column, Column | int, Column]] = {
        "source_total": (in_s, F.col("s_rows"), F.col("s_total")),
        "source_repeats": (in_s, F.col("s_rows") - 1, s_amount - F.col("s_total")),
        "missing": (in_s & ~in_t, 1, -s_amount),
        "source_blank": (in_s & in_t & ~has_s & has_t, 1, t_amount),
        "target_blank": (in_s & in_t & has_s & ~has_t, 1, -s_amount),
        "changed": (in_s & in_t & has_s & has_t & (s_amount != t_amount), 1, t_amount - s_amount),
        "extra": (in_t & ~in_s, 1, t_amount),
        "target_repeats": (in_t, F.col("t_rows") - 1, F.col("t_total") - t_amount),
        "target_total": (in_t, F.col("t_rows"), F.col("t_total")),
    }
    sums = [F.struct(F.lit(name).alias("step"), F.sum(F.when(taken, items)).alias("items"), F.sum(F.when(taken, amount)).alias("amount")) for name, (taken, items, amount) in steps.items()]
    done = both.agg(F.array(*sums).alias("steps")).select(F.explode("steps").alias("s")).select("s.*")
    # rows without a key belong to the total, and then leave it
    added = keyless.select(F.explode(F.array(*[F.struct(F.lit(step).alias("step"), F.col("rows").alias("items"), (F.col("total") * sign).alias("amount"))
                                               for step, sign in (("source_total", 1), ("no_key", -1))])).alias("s")).select("s.*")
    return done.unionByName(added).groupBy("step").agg(
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount"))


def premium_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the loaded policies' total premium differs from the source's, to the cent.

    Rows without a policy number, repeats, missing and extra lines, blank and
    changed premiums each have their step.
    """
    source, target = load(spark, tables_dir)
    key = F.when(F.col("pol_number").isNotNull(), F.struct(trimmed_key().alias("p"), F.col("line_no").cast("bigint").alias("l"))).alias("key")
    s = source.select(key, F.col("updated_at").alias("version"), parse_amount("premium").alias("amount"))
    t = target.select(key, F.col("updated_at").alias("version"), F.col("premium").alias("amount"))
    return measure_bridge(s, t).withColumn("step", F.when(F.col("step") == "no_key", "no_policy_number").otherwise(F.col("step")))
