"""Deliveries that don't reach the target in time, told as both sides stream in.

A streaming aggregation keeps when each delivery was sent and first arrived. A
delivery is judged once both streams have passed its due time, so a target that lags behind
raises no false alarm. What waits for its due time lies in a table by batch, and a
replayed batch replaces only its own rows: a restart neither repeats nor
loses an alert. A batch is read until all its deliveries have been due, so a long
history makes later batches no slower.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parity.functions.columns import q
from parity.workspace import read_stored

#: Keeps the state of many deliveries on disk; the setting holds for the query that starts with it.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
CLOCKS = "sent_until timestamp_ntz, arrived_until timestamp_ntz, due_until timestamp_ntz, batch_id int"


def _replace(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _at(time: datetime | None) -> Column:
    return F.lit(time and time.isoformat(" ")).cast("timestamp_ntz")


def _both_passed(sent: datetime | None, arrived: datetime | None) -> datetime | None:
    """The time that both streams have passed."""
    return None if sent is None or arrived is None else min(sent, arrived)


def _later(a: datetime | None, b: datetime | None) -> datetime | None:
    return max((t for t in (a, b) if t is not None), default=None)


def stream_overdue(source: DataFrame, target: DataFrame, keys: list[str], version: str, sent_at: str, arrived_at: str, out_path: str, checkpoint: str,
                   delay: timedelta = timedelta(hours=24), trigger: dict | None = None) -> StreamingQuery:
    """Appends a row to ``out_path`` when a delivery is overdue, and another when it arrives after all.

    A delivery is a distinct value of ``keys`` and ``version`` in the source; it is due
    ``delay`` after ``version``. Both streams come in order of their times
    ``sent_at`` and ``arrived_at``. Rows with a null key aren't deliveries, but
    move the clock on, so a side without news can send one to say so.
    """
    spark = source.sparkSession
    names = [*keys, version]
    waiting, clocks = f"{checkpoint.rstrip('/')}/deliveries", f"{checkpoint.rstrip('/')}/clocks"

    def side(rows: DataFrame, time: str, sent: bool) -> DataFrame:
        return rows.select(*[q(c).cast(source.schema[c].dataType) for c in names], q(time).alias("__time"), F.lit(sent).alias("__sent"), F.current_timestamp().alias("__seen"))

    sent = F.col("__sent")
    states = side(source, sent_at, True).unionByName(side(target, arrived_at, False)).groupBy(*[q(c) for c in names]).agg(
        F.min(F.when(sent, F.col("__seen"))).alias("__sent_in"), F.max(F.when(sent, F.col("__time"))).alias("__sent_until"),
        F.min(F.when(~sent, F.col("__time"))).alias("arrived_at"), F.max(F.when(~sent, F.col("__time"))).alias("__arrived_until"),
        F.min(F.when(~sent, F.struct("__time", "__seen"))).alias("__first"), F.max("__seen").alias("__seen"))

    def report(batch: DataFrame, batch_id: int) -> None:
        rows, seen = batch.withColumn("due_at", q(version) + F.lit(delay)), Observation()
        _replace(rows.observe(seen, F.max("__sent_until").alias("sent"), F.max("__arrived_until").alias("arrived"), F.max("due_at").alias("due")), waiting, batch_id)
        latest = seen.get
        # A batch without deliveries is judged from the start. Clocks stored without due_until count as not judged.
        due_until = latest["due"] or datetime.min
        _replace(spark.range(0, 1, 1, 1).select(_at(latest["sent"]).alias("sent_until"), _at(latest["arrived"]).alias("arrived_until"), _at(due_until).alias("due_until")), clocks, batch_id)
        told = read_stored(spark, clocks, CLOCKS).where(F.col("batch_id") < batch_id)
        sent_until, arrived_until = told.agg(F.max("sent_until"), F.max("arrived_until")).collect()[0]
        before, now = _both_passed(sent_until, arrived_until), _both_passed(_later(sent_until, latest["sent"]), _later(arrived_until, latest["arrived"]))
        # Batches whose deliveries were all due before have been judged; the others are as many as fit into the delay.
        judged = F.lit(False) if before is None else F.coalesce(F.col("due_until") < _at(before), F.lit(False))
        unjudged = [r["batch_id"] for r in told.where(~judged).select("batch_id").collect()]
        past = F.lit(False) if before is None else F.col("due_at") < _at(before)
        due = F.lit(False) if now is None else F.col("due_at") < _at(now)
        due = due if before is None else due & (F.col("due_at") >= _at(before))
        overdue = F.col("__sent_in").isNotNull() & (F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("due_at")))
        # The newest state of what fell due since the last batch, and what is new about deliveries that were due before.
        news = (F.col("batch_id") == batch_id) & past & ((F.col("__sent_in") == F.col("__seen")) | (F.col("__first.__seen") == F.col("__seen"))) & overdue
        known = spark.read.schema(rows.withColumn("batch_id", F.lit(0)).schema).option("basePath", waiting).parquet(*[f"{waiting}/batch_id={b}" for b in [*unjudged, batch_id]])
        newest = known.where(due | news).groupBy(*[q(c) for c in names], "due_at").agg(F.max(F.struct("batch_id", "__sent_in", "arrived_at")).alias("s"))
        found = newest.select(*[q(c) for c in names], "due_at", "s.arrived_at", "s.__sent_in")
        _replace(found.where(overdue).dropna(subset=names).drop("__sent_in"), out_path, batch_id)

    name, value = STATE_STORE
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        writer = states.writeStream.outputMode("update").foreachBatch(report).option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream")
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(name, before)


def overdue_deliveries(spark: SparkSession, out_path: str) -> DataFrame:
    """Each delivery reported so far, with its first arrival if there was one."""
    alerts = spark.read.parquet(out_path).drop("batch_id")
    return alerts.groupBy(*[q(c) for c in alerts.columns[:-1]]).agg(F.min("arrived_at").alias("arrived_at"))
