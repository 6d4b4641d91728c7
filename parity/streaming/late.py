"""Rows arriving behind an event-time watermark.

A row read in extract order sees the watermark ``W = max(updated_at of rows
extracted earlier) - delay``; rows with ``updated_at < W`` are the ones a
windowed stream would drop. The running maximum is computed without a
single-task window over the data: rows are folded to one maximum per
distinct arrival time, arrival times are range-partitioned into balanced,
ordered ranges, a windowed prefix maximum runs inside each range in
parallel, and a prefix maximum over the small per-range table supplies
what earlier ranges saw.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from parity.workspace import checkpoint_root, read_stored

DELAY = timedelta(hours=24)


def late_rows(rows: DataFrame, event: str = "updated_at", arrival: str = "extracted_at",
              delay: timedelta = DELAY, carry: datetime | None = None, parts: int | None = None) -> DataFrame:
    """Rows whose ``event`` time is below the watermark they see on arrival.

    ``carry`` is the greatest event time of rows that arrived before
    ``rows`` (None when there are none). Rows with equal arrival times see
    the same watermark. ``parts`` is the number of arrival-time ranges
    (default: the session's shuffle partitions).
    """
    spark = rows.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    per_arrival = rows.groupBy(F.col(arrival).alias("__a")).agg(F.max(event).alias("__m"))
    # Ranges of arrival time with balanced sizes (sampled bounds), so a busy
    # period is split over several tasks; ranges are ordered by time.
    ranged = per_arrival.repartitionByRange(n, "__a").withColumn("__p", F.spark_partition_id())
    within = F.max("__m").over(Window.partitionBy("__p").orderBy("__a").rowsBetween(Window.unboundedPreceding, -1))
    # Used twice below: sampled bounds could differ if the ranges were made again.
    checkpoint_root(spark)
    ranged = ranged.withColumn("__within", within).checkpoint()
    # One row per range: a table of at most `parts` rows, prefix-maxed and broadcast.
    ranges = ranged.groupBy("__p").agg(F.min("__a").alias("__lo"), F.max("__m").alias("__pm"))
    earlier = F.max("__pm").over(Window.orderBy("__lo").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("__p", earlier.alias("__before"))
    seen = ranged.join(F.broadcast(ranges), "__p")
    prior = F.greatest(F.col("__within"), F.col("__before"))
    if carry is not None:
        prior = F.greatest(prior, F.lit(carry))
    marks = seen.select(F.col("__a"), (prior - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS")).alias("__w"))
    joined = rows.join(marks, rows[arrival] == marks["__a"])
    return joined.where(F.col(event) < F.col("__w")).drop("__a", "__w")


def stream_late_rows(source_stream: DataFrame, out_path: str, state_path: str, checkpoint: str,
                     event: str = "updated_at", arrival: str = "extracted_at", delay: timedelta = DELAY,
                     trigger: dict | None = None) -> StreamingQuery:
    """Divert late rows of a stream read in arrival order to ``out_path``.

    The greatest event time of each batch is kept in ``state_path`` by batch
    id; a batch's carry is the maximum over earlier batch ids, so a replayed
    batch recomputes exactly the same late rows and overwrites its own
    partition.
    """
    spark: SparkSession = source_stream.sparkSession

    def divert(batch: DataFrame, batch_id: int) -> None:
        seen = read_stored(spark, state_path, batch.select(F.col(event).alias("m"), F.lit(0).alias("batch_id")).schema)
        carry = None if seen is None else seen.where(F.col("batch_id") < batch_id).agg(F.max("m")).collect()[0][0]
        late = late_rows(batch, event, arrival, delay, carry).withColumn("batch_id", F.lit(batch_id))
        (late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_path))
        (batch.agg(F.max(event).alias("m")).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(state_path))

    writer = source_stream.writeStream.foreachBatch(divert).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
