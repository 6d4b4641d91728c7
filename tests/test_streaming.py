"""Streaming jobs against their batch definitions, with stops and restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta

from parity.operators.keyed import latest_per_key
from parity.streaming import late, overdue, xml_ingest

SCHEMA = "k string, g string, u timestamp_ntz, e timestamp_ntz"
T0 = datetime(2026, 1, 1)


def _rows():
    # Made-up arrivals: key, group, change time, extract time; repeats and a late row included.
    out = []
    for i in range(40):
        out.append((f"k{i % 13}", ["A", "b", None][i % 3], T0 + timedelta(hours=i), T0 + timedelta(hours=i, minutes=5)))
    out.append(out[3])
    out.append(("late", "A", T0 + timedelta(hours=1), T0 + timedelta(hours=60)))
    return out


def _land(spark, rows, landing, batches):
    df = spark.createDataFrame(rows, SCHEMA).orderBy("e")
    ordered = df.collect()
    size = (len(ordered) + batches - 1) // batches
    for b in range(batches):
        chunk = ordered[b * size:(b + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            yield b


def test_late_rows_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter(tuple(r) for r in late.late_rows(df, "u", "e").select("k", "g", "u", "e").collect())
    want = Counter()
    for r in rows:
        earlier = [x[2] for x in rows if x[3] < r[3]]
        if earlier and r[2] < max(earlier) - timedelta(hours=24):
            want[r] += 1
    assert got == want and want


def test_late_rows_stream_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _rows()
    landing, out, state, ck = f"{base}/land", f"{base}/late", f"{base}/state", f"{base}/ck"
    for _ in _land(spark, rows, landing, 4):
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        late.stream_late_rows(stream, out, state, ck, event="u", arrival="e").awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(out).select("k", "g", "u", "e").collect())
    want = Counter(tuple(r) for r in late.late_rows(spark.createDataFrame(rows, SCHEMA), "u", "e")
                   .select("k", "g", "u", "e").collect())
    assert got == want


def test_xml_ingest_parses_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ck = f"{base}/land", f"{base}/out", f"{base}/ck"
    os.makedirs(landing)
    for i in range(4):
        # Made-up extract files with a nested policy and an empty element.
        with open(f"{landing}/f{i}.xml", "w") as fh:
            fh.write(f"<R><Policy><PolNumber> 00{i} </PolNumber></Policy><A><Policy><LineOfBusiness/></Policy></A></R>")
        xml_ingest.ingest_xml_files(spark, landing, out, ck, files_per_batch=1).awaitTermination()
    xml_ingest.ingest_xml_files(spark, landing, out, ck).awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(out).select("file_name", "PolNumber", "LineOfBusiness").collect())
    want = Counter()
    for i in range(4):
        want[(f"f{i}.xml", f"00{i}", None)] += 1
        want[(f"f{i}.xml", None, "")] += 1
    assert got == want


def test_xml_ingest_lists_many_files_in_few_tasks(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{base}/land")
    for i in range(60):
        with open(f"{base}/land/f{i}.xml", "w") as fh:
            fh.write(f"<R><Policy><PolNumber>{i}</PolNumber></Policy></R>")
    query = xml_ingest.ingest_xml_files(spark, f"{base}/land", f"{base}/out", f"{base}/ck")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(query.runId) for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(f"{base}/out").count() == 60


def test_overdue_deliveries_are_reported_once(spark):
    """Made-up deliveries on time, late and lost; the query stops after each arrival, and the target lags behind the source."""
    base, at = tempfile.mkdtemp(prefix="run-", dir="/tmp"), lambda h: T0 + timedelta(hours=h)
    sent = [[("on time", at(0), at(1)), ("late", at(0), at(1)), ("lost", at(0), at(2)), ("lost", at(0), at(2))], [("on time", at(0), at(30)), ("sent late", at(2), at(31))], [(None, None, at(90))]]
    arrived = [[("on time", at(0), at(5))], [("late", at(0), at(26)), ("sent late", at(2), at(32))], [("late", at(0), at(80)), (None, None, at(90))]]
    schema, reports = "k string, u timestamp_ntz, t timestamp_ntz", []
    for new in zip(sent, arrived, strict=True):
        streams = []
        for name, rows in zip("st", new, strict=True):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
            streams.append(spark.readStream.schema(schema).parquet(f"{base}/{name}"))
        overdue.stream_overdue(*streams, ["k"], "u", "t", "t", f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
        reports.append(spark.read.parquet(f"{base}/alerts").count())
    got = {r["k"]: (r["due_at"], r["arrived_at"]) for r in overdue.overdue_deliveries(spark, f"{base}/alerts").collect()}
    assert got == {"late": (at(24), at(26)), "lost": (at(24), None), "sent late": (at(26), at(32))}
    assert reports[0] == 0 and reports[-1] == 3


def test_overdue_deliveries_are_kept_by_a_streaming_aggregation(spark):
    """A Python call for each delivery would take hours on millions of them."""
    base, schema = tempfile.mkdtemp(prefix="run-", dir="/tmp"), "k string, u timestamp_ntz, t timestamp_ntz"
    spark.createDataFrame([("a", T0, T0)], schema).write.parquet(f"{base}/rows")
    streams = [spark.readStream.schema(schema).parquet(f"{base}/rows") for _ in "st"]
    query = overdue.stream_overdue(*streams, ["k"], "u", "t", "t", f"{base}/alerts", f"{base}/checkpoint")
    query.awaitTermination()
    assert {o["operatorName"] for p in query.recentProgress for o in p["stateOperators"]} == {"stateStoreSave"}


def test_batches_whose_deliveries_were_all_due_are_not_read_again(spark):
    """Made-up deliveries, days apart; one batch has none, and one delivery is due long after the others of its batch."""
    base, at = tempfile.mkdtemp(prefix="run-", dir="/tmp"), lambda d: T0 + timedelta(days=d)
    schema = "k string, u timestamp_ntz, t timestamp_ntz"
    for day, sent in enumerate([[("first", at(0))], [("second", at(10)), ("later", at(25))], [(None, None)], [("third", at(30))], [(None, None)]]):
        streams = []
        for side in "st":
            rows = [(k, u, at(10 * day)) for k, u in (sent if side == "s" else [(None, None)])]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{side}")
            streams.append(spark.readStream.schema(schema).parquet(f"{base}/{side}"))
        if day > 1:
            # made up for the test: no Parquet, so that reading the first batch would fail
            with open(f"{base}/checkpoint/deliveries/batch_id=0/part-x.parquet", "w") as file:
                file.write("not Parquet")
        overdue.stream_overdue(*streams, ["k"], "u", "t", "t", f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    found = sorted((r["batch_id"], r["k"]) for r in spark.read.parquet(f"{base}/alerts").collect())
    assert found == [(1, "first"), (2, "second"), (3, "later"), (4, "third")]
