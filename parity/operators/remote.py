"""Finding the few keys that differ between two sites that can't exchange their rows.

Each site deals its keys into groups and sends a summary of each, an invertible
Bloom lookup table of fixed size: every key falls on three cells, and a cell holds the
number of its keys, and the exclusive or of the keys, of their rows' hashes and of a check value.
The same key with the same row cancels out between the sites. What is left in a cell with a
single difference is that difference; taking it out of its other cells
uncovers more. Only groups with too many differences exchange rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.columns import q
from parity.functions.hashing import row_hashes

#: Keys of a group, and cells of its summary (32 bytes each), which settle up to some 30 differences.
GROUP_KEYS, CELLS, PLACES = 4096, 48, 3
_BITS = (1 << 64) - 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def check_value(key: int, row: int) -> int:
    """What ``xxhash64(key, row)`` gives in Spark."""
    as_bytes = lambda n: (n & _BITS).to_bytes(8, "little")
    return _signed(xxhash.xxh64_intdigest(as_bytes(row), xxhash.xxh64_intdigest(as_bytes(key), 42)))


def places(check: int) -> list[int]:
    """The cells of an entry, one in each third of the table."""
    third = CELLS // PLACES
    return [i * third + (check >> 16 * i & 0xFFFF) % third for i in range(PLACES)]


def key_rows(site: DataFrame, key: str, groups: int) -> DataFrame:
    """One row for each key of a site: ``key``, its ``group``, and a hash of all its rows (``row``); null keys take no part."""
    h1, _ = row_hashes(site.columns)
    return (site.where(q(key).isNotNull()).groupBy(q(key).cast("bigint").alias("key")).agg(F.sort_array(F.collect_list(h1)).alias("rows"))
            .select("key", F.pmod(F.xxhash64(F.lit("group"), "key"), F.lit(groups)).alias("group"), F.xxhash64("rows").alias("row")))


def summaries(rows: DataFrame) -> DataFrame:
    """The cells of every group, from :func:`key_rows`: ``group, cell, n, key, row, check``."""
    third = CELLS // PLACES
    place = lambda i: F.shiftrightunsigned("check", 16 * i).bitwiseAND(F.lit(0xFFFF)) % third + i * third
    placed = rows.withColumn("check", F.xxhash64("key", "row")).select("*", F.explode(F.array(*[place(i) for i in range(PLACES)])).alias("cell"))
    return placed.groupBy("group", "cell").agg(F.count("*").alias("n"), *[F.bit_xor(c).alias(c) for c in ("key", "row", "check")])


def decoded(cells: dict[int, list[int]]) -> list[tuple[int, int]] | None:
    """Keys and sides (1 or -1) of the entries left in a group's cells ``[n, key, row, check]``; None if they can't all be told."""
    found, waiting = [], list(cells)
    while waiting:
        n, key, row, check = cells.get(waiting.pop(), (0, 0, 0, 0))
        if abs(n) != 1 or check_value(key, row) != check:
            continue
        found.append((key, n))
        for place in places(check):
            held = cells.setdefault(place, [0, 0, 0, 0])
            cells[place] = [held[0] - n, held[1] ^ key, held[2] ^ row, held[3] ^ check]
            waiting.append(place)
    return None if any(any(cell) for cell in cells.values()) else found


def _settled(cells: pd.DataFrame) -> pd.DataFrame:
    """The differences of one group, or a row without a key if its rows have to be compared."""
    group = cells["group"].iloc[0]
    found = decoded({c: list(v) for c, *v in cells[["cell", "n", "key", "row", "check"]].itertuples(index=False)})
    rows = [(group, None, None)] if found is None else [(group, key, side) for key, side in found]
    return pd.DataFrame(rows, columns=["group", "key", "side"]).astype({"key": "Int64", "side": "Int64"})


def differing_keys(a: DataFrame, b: DataFrame, key: str, path: str, group_keys: int = GROUP_KEYS) -> DataFrame:
    """The keys (whole numbers) whose rows differ: ``key`` and ``difference``, which is only_a, only_b or changed.

    All columns count; NULL equals NULL. ``<path>/groups`` tells for each group with
    differences whether its summary ``settled`` it or its rows were compared.
    """
    spark, groups = a.sparkSession, max(1, a.count() // group_keys)
    sides = {}
    for name, site in (("a", a), ("b", b)):
        key_rows(site, key, groups).write.parquet(f"{path}/{name}")  # stays at its site
        sides[name] = spark.read.parquet(f"{path}/{name}")
    both = summaries(sides["a"]).unionByName(summaries(sides["b"]).withColumn("n", -F.col("n")))
    left = both.groupBy("group", "cell").agg(F.sum("n").alias("n"), *[F.bit_xor(c).alias(c) for c in ("key", "row", "check")])
    left = left.where("n <> 0 or key <> 0 or row <> 0 or check <> 0")
    left.groupBy("group").applyInPandas(_settled, "group bigint, key bigint, side bigint").write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    found.groupBy("group").agg((F.count("key") == F.count("*")).alias("settled")).write.parquet(f"{path}/groups")

    unsettled = found.where("key is null").select("group")
    rest_a, rest_b = (side.join(unsettled, "group", "left_semi").select("key", F.col("row").alias(name)) for name, side in sides.items())
    compared = rest_a.join(rest_b, "key", "full_outer").where(~F.col("a").eqNullSafe(F.col("b")))
    ends = found.where("key is not null").groupBy("key").agg((F.max("side") == 1).alias("in_a"), (F.min("side") == -1).alias("in_b")).unionByName(
        compared.select("key", F.col("a").isNotNull().alias("in_a"), F.col("b").isNotNull().alias("in_b")))
    return ends.select("key", F.when(F.col("in_a") & F.col("in_b"), "changed").when(F.col("in_a"), "only_a").otherwise("only_b").alias("difference"))
