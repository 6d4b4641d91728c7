"""Rows beside a moment, spans of validity, and groups with many faults, on small rows made up for the tests."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from parity.operators.timeline import spans, with_neighbour
from parity.plans import history
from parity.plans.tables import read_table
from tests.conftest import tables_dir

START = datetime(2026, 1, 1)


def hours(n):
    return None if n is None else START + timedelta(hours=n)


@pytest.mark.parametrize("after", [False, True])
def test_neighbours_across_days(spark, after):
    """One key has most rows; some days hold nothing but rows that look for a value."""
    random.seed(1)
    rows = [(random.choice("aaaaab"), random.randrange(400), random.randrange(3), random.choice([None, None, i])) for i in range(300)]
    rows = list({r[:3]: r for r in rows}.values())
    frame = spark.createDataFrame([(k, hours(t), n, v) for k, t, n, v in rows], "k string, t timestamp_ntz, n int, v int").repartition(3)
    got = {(r["k"], r["t"], r["n"]): r["near"] for r in with_neighbour(frame, "k", "t", "v", "near", "n", after).collect()}
    for k, t, n, _ in rows:
        beside = sorted(r[1:] for r in rows if r[0] == k and r[3] is not None and ((r[1:3] > (t, n)) if after else (r[1:3] < (t, n))))
        assert got[k, hours(t), n] == (beside[0 if after else -1][2] if beside else None)
    assert len(got) == len(rows)


def test_spans_equal_a_count_for_every_hour(spark):
    random.seed(2)
    covers = [(k, start, random.choice([None, *range(start - 2, start + 60)]) if random.random() < 0.8 else start + 30)
              for k in range(8) for start in (random.randrange(300) for _ in range(random.randrange(1, 9)))]
    expected = set()
    for k in range(8):
        held = [sum(c[1] <= h and (c[2] is None or h < c[2]) for c in covers if c[0] == k) for h in range(500)]
        covered = [h for h, n in enumerate(held) if n]
        for problem, hit in (("gap", lambda n: n == 0), ("overlap", lambda n: n > 1)):
            at = covered[0] if covered else 500
            while at < 500:
                end = next((h for h in range(at, 500) if hit(held[h]) != hit(held[at])), 500)
                if hit(held[at]) and (problem == "overlap" or end <= covered[-1]):
                    expected.add((k, problem, hours(at), None if end == 500 else hours(end), max(held[at:end])))
                at = end
    frame = spark.createDataFrame([(k, hours(a), hours(b)) for k, a, b in covers], "k int, a timestamp_ntz, b timestamp_ntz")
    columns = ["key", "problem", "span_from", "span_to", "most_rows"]
    assert {tuple(r) for r in spans(frame, "k", "a", "b").select(*columns).collect()} == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repaired_history_needs_no_repair(spark, name):
    changes, loaded = (read_table(spark, tables_dir(name), t) for t in ("line_changes", "line_history"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history.repair_history(changes, loaded, f"{path}/first")
    repaired = spark.read.parquet(f"{path}/first/history")
    assert repaired.schema.simpleString() == loaded.schema.simpleString()
    assert repaired.select("history_id").distinct().count() == repaired.count()
    again = history.repair_history(changes, repaired, f"{path}/second")
    assert [r["change"] for r in again.select("change").distinct().collect()] == ["keep"]
    late = history.load_outcomes(changes, repaired.withColumn("loaded_at", F.col("valid_from")))
    assert [r["outcome"] for r in late.select("outcome").distinct().collect()] == ["current"]


def test_planted_cause_is_found(spark):
    """One agent's faults lie in one state, so both the agent and that pair stand out; a status is a cause of its own."""
    random.seed(3)
    rows = [(random.choice("abcde"), random.choice(["x", "y", None]), random.choice(["new", "old", "odd"] if i % 9 == 0 else ["new", "old"]), "c") for i in range(6000)]
    rows = [(*r, r[:2] == ("a", None) or r[2] == "odd" or random.random() < 0.005) for r in rows]
    frame = spark.createDataFrame(rows, "agent string, state string, status string, code string, fault boolean")
    found = {(r["attributes"], r["agent"], r["state"], r["status"]): (r["rows"], r["faults"]) for r in history.hotspots(frame, "fault", ["agent", "state", "status", "code"]).collect()}
    size = lambda group: (len(group), sum(r[4] for r in group))
    assert found == {("agent", "a", None, None): size([r for r in rows if r[0] == "a"]), ("agent,state", "a", None, None): size([r for r in rows if r[:2] == ("a", None)]),
                     ("status", None, None, "odd"): size([r for r in rows if r[2] == "odd"])}
    assert history.hotspots(frame.limit(0), "fault", ["agent", "state"]).count() == 0


def test_hotspots_are_planned_without_a_run(spark):
    """A total that is counted ahead would compute the rows, and all that leads to them, twice."""
    context = spark.sparkContext
    context.setJobGroup("hotspots", "")
    try:
        history.hotspots(spark.range(9).selectExpr("string(id) as agent", "'x' as state", "id = 1 as fault"), "fault", ["agent", "state"])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert not context.statusTracker().getJobIdsForGroup("hotspots")


def test_load_outcomes_of_odd_rows(spark):
    """Rows without a line or a time, lines known only by their end, and rows that come twice."""
    at = lambda day: day and datetime(2024, 1, day)
    changes = [(1, 1, "I", at(1), "a"), (2, 1, "U", at(3), "b"), (3, None, "I", at(1), "a"), (4, 2, "D", at(1), None), (5, 3, "I", None, "a"), (5, 3, "I", None, "a"), (6, 4, "I", at(1), None)]
    loaded = [(1, 1, "a", at(2)), (2, 1, "a", at(4)), (2, 1, "a", at(4)), (3, 1, "c", at(4)), (4, 1, "a", None), (5, None, "a", at(2)), (6, 2, None, at(2)), (7, 3, "a", at(2)), (8, 3, "a", None),
              (9, 4, None, at(2)), (10, 9, "a", at(2))]
    rest = ["cast(null as string) as coverage_code", "cast(null as string) as agent_code", "'on' as status", "cast(1 as decimal(12,2)) as premium"]
    changes = spark.createDataFrame(changes, "change_id bigint, line_id bigint, op string, changed_at timestamp_ntz, state string").selectExpr("*", *rest)
    loaded = spark.createDataFrame(loaded, "history_id bigint, line_id bigint, state string, loaded_at timestamp_ntz").selectExpr("*", *rest, "'unused' as note")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loaded.write.parquet(f"{path}/loaded")
    found = history.load_outcomes(changes, spark.read.parquet(f"{path}/loaded"))
    got = sorted((r["history_id"], r["outcome"], r["source_changed_at"], r["stale_since"]) for r in found.collect())
    stale = (2, "stale", at(3), at(3))
    assert got == [(1, "current", at(1), None), stale, stale, (3, "wrong", at(3), None), (4, "wrong", None, None), (5, "unknown", at(1), None), (6, "unknown", at(1), None),
                   (7, "unknown", None, None), (8, "unknown", None, None), (9, "current", at(1), None), (10, "unknown", None, None)]
    # columns that nobody asks for aren't moved along
    assert "note#" not in found.select("state", "outcome")._jdf.queryExecution().executedPlan().toString()
