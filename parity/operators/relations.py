"""Referential checks over a graph of relations: rows whose parent row didn't arrive.

All relations are checked in one aggregation. Every child table gives its
values for each relation it is part of, every parent table its keys, and a
value that only children have is an orphan. So each table is read once however many
relations it takes part in, and a value that a third of all rows share is counted
before it moves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.columns import q
from parity.results import FAIL, PASS


# Up to so many orphan values are sent to every task, so that the child table stays where it is.
MAX_SENT_VALUES = 2_000_000


@dataclass(frozen=True)
class Relation:
    """Values of ``child_column`` are expected in the parent's ``parent_column``."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def _uses(tables: dict[str, DataFrame], relations: list[Relation], loaded: bool) -> DataFrame:
    """Each table's values by relation: ``relation`` (its position), ``value`` as text, ``child`` or parent, and the side."""
    frames = []
    for name, table in tables.items():
        values = []
        for i, r in enumerate(relations):
            kind = tables[r.parent_table].schema[r.parent_column].dataType  # both ends in the same type, so equal values have equal texts
            if r.child_table == name:
                values.append((i, q(r.child_column).cast(kind), True))
            if r.parent_table == name:
                values.append((i, q(r.parent_column), False))
        entries = [F.struct(F.lit(i).alias("relation"), value.cast("string").alias("value"), F.lit(child).alias("child")) for i, value, child in values]
        if entries:
            frames.append(table.select(F.explode(F.array(*entries)).alias("e")).select("e.*", F.lit(loaded).alias("loaded")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def relation_values(loaded: dict[str, DataFrame], source: dict[str, DataFrame], relations: list[Relation]) -> DataFrame:
    """For each ``relation`` and ``value``, the child and parent rows that hold it among the loaded tables and at the source."""
    count = lambda side, child: F.count_if(side & (F.col("child") == child))
    side = F.col("loaded")
    return _uses(loaded, relations, True).unionByName(_uses(source, relations, False)).groupBy("relation", "value").agg(
        count(side, True).alias("rows"), count(side, False).alias("parents"), count(~side, True).alias("source_rows"), count(~side, False).alias("source_parents"))


def orphan_report(values: DataFrame, relations: list[Relation]) -> DataFrame:
    """One row for each relation, from :func:`relation_values`; null is no orphan.

    ``source_orphan_rows`` counts the same on the complete source, so faults of
    the load can be told from old ones.
    """
    names = values.sparkSession.createDataFrame([(i, r.child_table, r.child_column, r.parent_table) for i, r in enumerate(relations)],
                                                "relation int, child_table string, child_column string, parent_table string")
    known = F.col("value").isNotNull()
    total = lambda condition, rows: F.sum(F.when(condition, F.col(rows)))
    orphan = known & (F.col("parents") == 0) & (F.col("rows") > 0)
    by = values.groupBy("relation").agg(total(orphan, "rows").alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"),
                                        total(known & (F.col("source_parents") == 0), "source_rows").alias("source_orphan_rows"), total(~known, "rows").alias("null_rows"))
    counts = ["orphan_rows", "orphan_keys", "source_orphan_rows", "null_rows"]
    out = names.join(by, "relation", "left").fillna(0, counts)
    return out.select("child_table", "child_column", "parent_table", *counts, F.when(F.col("orphan_rows") == 0, PASS).otherwise(FAIL).alias("status"))


def orphan_rows(relation: Relation, child: DataFrame, parent: DataFrame, values: DataFrame, keys: int) -> DataFrame:
    """The rows of ``child`` that hold one of the relation's ``keys`` orphan ``values``.

    Orphans are few beside their table, so their values go to its rows; only more than
    :data:`MAX_SENT_VALUES` of them are worth a shuffle of the table.
    """
    value = q(relation.child_column).cast(parent.schema[relation.parent_column].dataType).cast("string")
    return child.join(F.broadcast(values) if keys <= MAX_SENT_VALUES else values, value == values["value"], "left_semi")


def audit_relations(spark: SparkSession, loaded: dict[str, DataFrame], source: dict[str, DataFrame], relations: list[Relation], path: str) -> DataFrame:
    """Checks every relation, stores the orphan rows below the new folder ``path``, and returns the report.

    ``loaded`` and ``source`` map table names to the loaded and the complete
    tables. The orphans of each broken relation lie in
    ``<path>/orphans/<child table>.<child column>`` with all columns of their table and
    the ``missing_from`` parent table.
    """
    relation_values(loaded, source, relations).write.parquet(f"{path}/values")
    values = spark.read.parquet(f"{path}/values")
    orphan_report(values, relations).write.parquet(f"{path}/report")
    report = spark.read.parquet(f"{path}/report")
    broken = {(r["child_table"], r["child_column"], r["parent_table"]): r["orphan_keys"] for r in report.where("orphan_rows > 0").collect()}
    for i, r in enumerate(relations):
        if keys := broken.get((r.child_table, r.child_column, r.parent_table)):
            orphans = values.where((F.col("relation") == i) & F.col("value").isNotNull() & (F.col("parents") == 0) & (F.col("rows") > 0)).select("value")
            rows = orphan_rows(r, loaded[r.child_table], loaded[r.parent_table], orphans, keys)
            rows.withColumn("missing_from", F.lit(r.parent_table)).write.parquet(f"{path}/orphans/{r.child_table}.{r.child_column}")
    return report
