"""Discovering candidate keys: the minimal column sets that identify rows.

A set is a key when no two rows agree on all of its columns (NULL is an
ordinary value). Each column is hashed once per row (NULL-aware, with two
independent 64-bit hash families, both depending on the column's position);
the hash of a column set is the XOR of its columns' hashes. The sets are a
literal list that each row is combined with, so the generated code stays small
however many sets there are.

1. Two samples: most sets are no keys, and two rows that agree show it. The first
   draws rows, and finds the sets that repeat often. The second draws values: for
   each set left, all rows whose hash falls in a fixed share of all hashes. Rows that
   agree are drawn together, so it also finds sets that repeat rarely. Samples only
   rule sets out, so they never lose a key.
2. Verification, level by level, skipping supersets of keys found: a set is
   a key when no 128-bit set hash occurs twice. Two different value
   tuples share a 128-bit hash with probability about ``n^2 / 2^128``.
   Rows that agree on a set agree on all its subsets. So the rows that repeat a
   failed set are kept, and its supersets are verified on them alone.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.hashing import SECOND_HASH_SALT
from parity.workspace import checkpoint_root

# Repeated set hashes sent to every task; more are joined by a shuffle.
BROADCAST_CLASHES = 500_000


def _column_hashes(df: DataFrame) -> DataFrame:
    """The two hashes of each row's columns, after a zero that stands for no column."""
    def hashes(salt: str) -> Column:
        each = (f"xxhash64('{salt}{i}', `{c}`, `{c}` IS NULL)" for i, c in enumerate(df.columns))
        return F.expr(f"array(0L, {', '.join(each)})")
    return df.select(hashes("").alias("h1"), hashes(SECOND_HASH_SALT).alias("h2"))


def _per_set(hashed: DataFrame, sets: dict[int, tuple[int, ...]], within: dict[int, int] | None = None) -> DataFrame:
    """Each row's 128-bit hash (``a``, ``b``) of every set, beside its column hashes.

    ``sets`` has the sets' column positions by set id. With ``within``, a set
    is only combined with the rows kept for the failed set named there.
    """
    width = max(map(len, sets.values()))
    literal = ", ".join(
        f"named_struct('id', {i}, 'within', {within[i] if within else -1}, "
        + ", ".join(f"'c{j}', {s[j] if j < len(s) else 0}" for j in range(width)) + ")" for i, s in sets.items())
    rows = hashed.select("*", F.explode(F.expr(f"array({literal})")).alias("s"))
    if within:
        rows = rows.where("s.within = failed_set")
    a, b = (reduce(Column.bitwiseXOR, [F.col(h)[F.col(f"s.c{j}")] for j in range(width)]) for h in ("h1", "h2"))
    return rows.select("h1", "h2", F.col("s.id").alias("set_id"), a.alias("a"), b.alias("b"))


def _clashes(per_set: DataFrame) -> DataFrame:
    """The set hashes on which two rows agree."""
    return per_set.groupBy("set_id", "a", "b").count().where(F.col("count") > 1).select("set_id", "a", "b")


def _not_ruled_out(sets: dict[int, tuple[int, ...]], per_set: DataFrame) -> dict[int, tuple[int, ...]]:
    """The sets on which no two of the given rows agree, nor on a superset."""
    seen = [set(sets[r["set_id"]]) for r in _clashes(per_set).select("set_id").distinct().collect()]
    return {i: s for i, s in sets.items() if not any(set(s) <= k for k in seen)}


def candidate_keys(df: DataFrame, max_size: int = 3, sample_rows: int = 20_000) -> DataFrame:
    """Minimal keys with at most ``max_size`` columns: ``columns`` (sorted), ``size``.

    ``df`` is read several times, and must give the same rows each time. With
    repeated rows no set is a key, as those rows agree on every set.
    """
    spark = df.sparkSession
    cols = df.columns
    n = df.count()
    hashed = _column_hashes(df)
    left = dict(enumerate(s for k in range(1, max_size + 1) for s in combinations(range(1, len(cols) + 1), k))) if n else {}
    # The samples' sizes only matter for speed: whatever is drawn proves what it rules out.
    if left:
        left = _not_ruled_out(left, _per_set(_column_hashes(df.sample(min(1.0, sample_rows / n), seed=1)), left))
    share = n // (5 * sample_rows)
    if left and share > 1:
        left = _not_ruled_out(left, _per_set(hashed, left).where(F.pmod("a", F.lit(share)) == 0))

    checkpoint_root(spark)
    keys: list[tuple[int, ...]] = []
    failed: dict[int, tuple[int, ...]] = {}
    repeats: DataFrame | None = None  # the rows that repeat a failed set, by that set's id
    for size in range(1, max_size + 1):
        left = {i: s for i, s in left.items() if not any(set(k) <= set(s) for k in keys)}
        level = {i: s for i, s in left.items() if len(s) == size}
        if not level:
            continue
        # Sets are numbered by size, so the last failed subset has the most columns.
        within = {i: max(subsets) for i, s in level.items() if (subsets := [f for f, t in failed.items() if set(t) <= set(s)])}
        parts = []
        if whole := {i: s for i, s in level.items() if i not in within}:
            parts.append(_per_set(hashed, whole))
        if within:
            parts.append(_per_set(repeats, {i: level[i] for i in within}, within))
        per_set = reduce(DataFrame.unionByName, parts)
        clashes = _clashes(per_set).checkpoint()
        found = {r["set_id"]: r["count"] for r in clashes.groupBy("set_id").count().collect()}
        keys += [s for i, s in level.items() if i not in found]
        if found and size < max_size:
            hits = F.broadcast(clashes) if sum(found.values()) <= BROADCAST_CLASHES else clashes
            rows = (per_set.join(hits, ["set_id", "a", "b"], "left_semi")
                    .select(F.col("set_id").alias("failed_set"), "h1", "h2").checkpoint())
            repeats = repeats.unionByName(rows) if repeats is not None else rows
            failed |= {i: level[i] for i in found}
    found_keys = [(sorted(cols[i - 1] for i in k), len(k)) for k in keys]
    return spark.createDataFrame(found_keys, "columns array<string>, size int")
