"""Probabilistic record linkage of lines left unmatched by a keyed comparison.

A Fellegi-Sunter model scores a candidate pair by summing, over the compared
fields, ``log2(m / u)`` when the field agrees and ``log2((1 - m) / (1 - u))``
when it does not:

* ``m`` (agreement among true matches) is learned from the lines that the
  key already matched: the share of matched lines whose field agrees;
* ``u`` (agreement by chance) is the probability that two random target
  lines share a value, ``sum(p_v^2)`` over the field's value frequencies.

Candidates come from several blocking passes, each an equi-join on a few
fields of *distinct* unmatched records (repeats folded first), so no cross
join is formed. Each source record keeps its best candidate, chosen by an
aggregate over its pairs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.columns import q

# Agreement rate assumed among true matches for fields that define the key.
KEY_FIELD_AGREEMENT = 0.95


def agreement_rates(matched_pairs: DataFrame, fields: list[str]) -> dict[str, float]:
    """``m`` per field from known matches given as ``s_<field>``/``t_<field>`` columns."""
    aggs = [F.avg(F.when(q("s_" + f).eqNullSafe(q("t_" + f)), 1.0).otherwise(0.0)).alias(f) for f in fields]
    row = matched_pairs.agg(*aggs).collect()[0]
    return {f: (row[f] if row[f] is not None else KEY_FIELD_AGREEMENT) for f in fields}


def chance_agreement(records: DataFrame, fields: list[str]) -> dict[str, float]:
    """``u`` per field: probability that two random records share the value."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), q(f).cast("string").alias("v")) for f in fields])
    counts = records.select(F.inline(pairs)).groupBy("field", "v").agg(F.count(F.lit(1)).alias("c"))
    stats = counts.groupBy("field").agg((F.sum(F.col("c").cast("double") * F.col("c")) / F.pow(F.sum("c"), 2)).alias("u"))
    # One row per field.
    got = {r["field"]: r["u"] for r in stats.collect()}
    return {f: got.get(f, 0.0) for f in fields}


def _clip(p: float) -> float:
    return min(max(p, 1e-6), 1 - 1e-6)


def link_records(source: DataFrame, target: DataFrame, fields: list[str], ids: list[str],
                 m: dict[str, float], u: dict[str, float], blocks: list[list[str]]) -> DataFrame:
    """Best target candidate per distinct source record, with its weight and probability.

    ``ids`` name the identifying fields reported for both sides. Output:
    ``s_<id>..., t_<id>..., match_weight, match_probability, disagreeing, copies``.
    """
    s = source.select(*[q(f) for f in fields]).groupBy(*[q(f) for f in fields]).agg(
        F.count(F.lit(1)).alias("copies"))
    t = target.select(*[q(f) for f in fields]).distinct()
    s = s.select(*[q(f).alias("s_" + f) for f in fields], "copies")
    t = t.select(*[q(f).alias("t_" + f) for f in fields])
    passes = []
    for block in blocks:
        cond = [q("s_" + f) == q("t_" + f) for f in block]
        passes.append(s.join(t, reduce(lambda a, b: a & b, cond), "inner"))
    pairs = reduce(lambda a, b: a.unionByName(b), passes).distinct()

    agree = {f: q("s_" + f).eqNullSafe(q("t_" + f)) for f in fields}
    weight = reduce(lambda a, b: a + b, [
        F.when(agree[f], F.lit(math.log2(_clip(m[f]) / _clip(u[f]))))
        .otherwise(F.lit(math.log2((1 - _clip(m[f])) / (1 - _clip(u[f]))))) for f in fields])
    disagreeing = F.array_compact(F.array(*[F.when(~agree[f], F.lit(f)) for f in sorted(fields)]))
    scored = pairs.select(*[q("s_" + f) for f in fields], "copies",
                          F.struct(weight.alias("w"), *[q("t_" + i).alias("t_" + i) for i in ids],
                                   disagreeing.alias("d")).alias("cand"))
    best = scored.groupBy(*[q("s_" + f) for f in fields], "copies").agg(F.max("cand").alias("b"))
    return best.select(*[q("s_" + i) for i in ids], *[F.col("b")["t_" + i].alias("t_" + i) for i in ids],
                       F.col("b.w").alias("match_weight"), F.col("b.d").alias("disagreeing"), "copies")


def with_probability(links: DataFrame, prior_odds: float) -> DataFrame:
    """Posterior match probability from the weight and the prior odds of a match."""
    log_odds = F.col("match_weight") + F.lit(math.log2(max(prior_odds, 1e-12)))
    return links.withColumn("match_probability", 1 / (1 + F.pow(F.lit(2.0), -log_odds)))
