"""Keys that differ between two sites, on rows made up for the test."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from parity.operators.remote import check_value, differing_keys


def test_check_value_is_that_of_spark(spark):
    rows = [(random.getrandbits(64) - 2**63, random.getrandbits(64) - 2**63) for _ in range(50)] + [(0, 0), (-1, 1)]
    got = spark.createDataFrame(rows, "a bigint, b bigint").select("a", "b", F.xxhash64("a", "b")).collect()
    assert all(check_value(r[0], r[1]) == r[2] for r in got)


@pytest.mark.parametrize("changes", [0, 8, 3000])
def test_differing_keys(spark, changes):
    """A few differences are told by summaries alone, many by comparing the rows of their groups."""
    random.seed(changes)
    a = {k: (random.choice([None, "x", "y"]), random.choice([None, float("nan"), 1.5])) for k in range(-4000, 4000)}
    b = dict(a)
    for k in random.sample(sorted(a), changes):
        what = random.randrange(3)
        if what == 0:
            del b[k]
        elif what == 1:
            del a[k]
        else:
            b[k] = ("changed", b[k][1])
    repeated = [(5000, "twice", 1.0)] * 2
    frame = lambda rows, more: spark.createDataFrame([(k, *v) for k, v in rows.items()] + more + [(None, "no key", None)], "id bigint, `a.b` string, v double").repartition(4)
    expected = {k: "only_a" if k not in b else "only_b" if k not in a else "changed" for k in a.keys() | b.keys() if k not in a or k not in b or a[k][0] != b[k][0]}
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    found = differing_keys(frame(a, repeated), frame(b, repeated[:1]), "id", path, group_keys=1000)
    assert {r["key"]: r["difference"] for r in found.collect()} == expected | {5000: "changed"}
    settled = {r["settled"] for r in spark.read.parquet(f"{path}/groups").collect()}
    assert settled == {changes < 3000}
