"""Estimating the mismatch rate of a load from a sample of source rows.

The exact quantity is ``r = |source - target| / |source|`` with bag
semantics. Each source row enters the sample independently with probability
``p``. For a sampled row of value ``v`` the unbiased contribution is the
share of ``v``'s source copies that the target lacks,
``max(m_v - n_v, 0) / m_v``; ``m_v`` and ``n_v`` are counted exactly, but
only for the sampled values: the sample's distinct rows (a few thousand,
size checked) are broadcast and semi-joined to both full tables, so neither
table is shuffled. The estimate is the mean contribution, with a Wilson
interval widened by the finite-population correction.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.columns import q

# Largest sample (distinct rows) that is broadcast; larger ones are shuffled.
BROADCAST_ROWS = 200_000


def _semi(full: DataFrame, sample: DataFrame, cols: list[str], broadcast: bool) -> DataFrame:
    keys = sample.select(*[q(c).alias("k_" + c) for c in cols]).distinct()
    keys = F.broadcast(keys) if broadcast else keys
    cond = [full[c].eqNullSafe(keys["k_" + c]) for c in cols]
    return full.join(keys, cond, "left_semi")


def sampled_mismatch_rate(source: DataFrame, target: DataFrame, min_rows: int = 10_000,
                          seed: int | None = None, z: float = 1.959964) -> DataFrame:
    """One row: ``sample_rows, estimate, low, high`` for the bag-difference rate."""
    cols = source.columns
    target = target.toDF(*cols)
    n = source.count()
    spark = source.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, None, None, None)], "sample_rows bigint, estimate double, low double, high double")
    if n <= min_rows:
        p, sample = 1.0, source
    else:
        # Expected size well above the floor: falling short is a >8-sigma event.
        target_size = min_rows + 8 * math.sqrt(min_rows) + 200
        p = min(1.0, target_size / n)
        sample = source.sample(withReplacement=False, fraction=p, seed=seed)
    counted = sample.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("k"))
    distinct_rows = counted.count()
    small = distinct_rows <= BROADCAST_ROWS
    m = _semi(source, counted, cols, small).groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("m"))
    t = _semi(target, counted, cols, small).groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("t"))

    def nse(a: DataFrame, b: DataFrame) -> list:
        return [a[c].eqNullSafe(b[c]) for c in cols]

    joined = counted.join(m, nse(counted, m), "left").select(*[counted[c] for c in cols], "k", "m")
    joined = joined.join(t, nse(joined, t), "left").select("k", "m", F.coalesce(F.col("t"), F.lit(0)).alias("t"))
    y = F.greatest(F.col("m") - F.col("t"), F.lit(0)) / F.col("m")
    stats = joined.agg(F.sum("k").alias("s"), F.sum(F.col("k") * y).alias("sy"))
    s, est = F.col("s"), F.col("sy") / F.col("s")
    fpc = F.lit(1.0) - s / F.lit(float(n))
    n_eff = F.when(fpc > 0, s / fpc)
    zz = F.lit(z * z)
    centre = (est + zz / (2 * n_eff)) / (1 + zz / n_eff)
    half = (F.lit(z) * F.sqrt(est * (1 - est) / n_eff + zz / (4 * n_eff * n_eff))) / (1 + zz / n_eff)
    low = F.when(n_eff.isNull(), est).otherwise(F.greatest(F.lit(0.0), centre - half))
    high = F.when(n_eff.isNull(), est).otherwise(F.least(F.lit(1.0), centre + half))
    return stats.select(s.cast("bigint").alias("sample_rows"), est.cast("double").alias("estimate"),
                        low.cast("double").alias("low"), high.cast("double").alias("high"))
