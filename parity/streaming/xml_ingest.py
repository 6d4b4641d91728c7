"""Ingest XML extract files as they land in a folder.

Spark's file stream source records every file it has read in the
checkpoint, so each file is parsed exactly once across stops and restarts;
the file sink commits each batch atomically with the same guarantee.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parity.sources.xmltext import POLICY_SCHEMA

#: How many tasks list a batch's files; Spark's default starts one for each file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _listing_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` that lists files in a few tasks for each core."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    return session


def ingest_xml_files(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                     row_tag: str = "Policy", schema: str = POLICY_SCHEMA, files_per_batch: int | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Parse new files under ``landing`` into rows of ``schema`` plus the
    ``file_name`` each came from, appended to ``out_path``.

    The query runs in a session of its own with the settings of ``spark``,
    as the file source looks up how to list files while it runs."""
    reader = _listing_session(spark).readStream.format("xml").option("rowTag", row_tag).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fields = [f.strip().split()[0] for f in schema.split(",")]
    rows = reader.load(landing).select(F.col("_metadata.file_name").alias("file_name"), *fields)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
