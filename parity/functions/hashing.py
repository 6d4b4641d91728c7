"""Order-insensitive multiset fingerprints of rows.

A row hash must tell ``(a, NULL)`` from ``(NULL, a)`` and ``''`` from NULL,
which Spark's ``xxhash64`` alone does not (it skips NULL arguments). Each
column is therefore hashed together with its NULL flag. Two independently
salted 64-bit hashes are summed exactly (as decimals, so sums never
overflow) together with the row count: the triple depends only on the
multiset of rows, never on order or partitioning, and two different
multisets collide with probability far below 2^-60.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.columns import q

# Salt that derives the second hash function from the first.
SECOND_HASH_SALT = "parity-fingerprint-2"


def _null_aware_args(cols: list[str]) -> list[Column]:
    args: list[Column] = []
    for c in cols:
        args.append(q(c))
        args.append(q(c).isNull())
    return args


def row_hashes(cols: list[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes of the named columns, aware of NULL positions."""
    args = _null_aware_args(cols)
    h1 = F.xxhash64(*args)
    h2 = F.xxhash64(F.lit(SECOND_HASH_SALT), *args)
    return h1, h2


def fingerprint_aggs(cols: list[str], prefix: str = "") -> list[Column]:
    """Aggregates giving ``rows, fp1, fp2`` for the named columns."""
    h1, h2 = row_hashes(cols)
    return [
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        F.sum(h1.cast("decimal(20,0)")).alias(f"{prefix}fp1"),
        F.sum(h2.cast("decimal(20,0)")).alias(f"{prefix}fp2"),
    ]


def fingerprint(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row ``rows, fp1, fp2`` for the whole frame (a map-side global aggregate)."""
    cols = cols if cols is not None else df.columns
    return df.agg(*fingerprint_aggs(cols))
