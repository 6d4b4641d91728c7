"""Repairing the loaded policy lines: the changes that make them agree with the source.

A comparison says which keys differ. The change set says what to do about each:
insert, update or delete, or a review where the source can't settle the line.
It is stored first, so it can be read and approved; the repaired target is
written as a new table beside it and compared with the source again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.text import clean_text
from parity.operators import keyed
from parity.operators.quarantine import flag_rows
from parity.operators.schemas import schema_rows
from parity.plans.policy import COMPARED_COLUMNS, KEY, NORMALIZED_COLUMNS, load, normalize, normalized_columns
from parity.plans.tables import work_dir

CHANGE_COLUMNS = [*KEY, "change", *[c for c in NORMALIZED_COLUMNS if c not in KEY]]


@dataclass(frozen=True)
class Repair:
    """Stored results of a repair: the change set, the repaired target, and how its keys compare with the source."""

    changes: DataFrame
    target: DataFrame
    closing: DataFrame


def change_set(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row for each policy line that differs, with the ``change`` to make and, to insert or update, the source's values.

    Lines go to ``review`` when a side's latest rows disagree, when the source's
    latest rows hold text that the target's types can't take, and when only the target
    has the line but a source row without policy number has its line number
    and time of change.
    """
    declared = [(name, data_type, type_name) for _, _, _, name, data_type, _, _, type_name, _ in schema_rows("", "", target.schema)]
    s = flag_rows(source, declared).select(*normalized_columns(True), (F.size("bad_columns") > 0).alias("rejected"))
    t = target.select(*normalized_columns(False), F.lit(False).alias("rejected"))
    compared = keyed.keyed_comparison(s.where(F.col("pol_number").isNotNull()), t, KEY, COMPARED_COLUMNS, "updated_at",
                                      {"latest": F.max(F.struct("updated_at", "rejected"))})
    unnumbered = s.where(F.col("pol_number").isNull()).select(F.col("line_no").alias("line"), F.col("updated_at").alias("time")).distinct()
    outcome = F.col("outcome")
    same_line = (outcome == "extra") & (F.col("line_no") == F.col("line")) & (F.col("t_latest.updated_at") == F.col("time"))
    differing = compared.where(outcome != "same").join(unnumbered, same_line, "left")
    unsettled = (outcome == "ambiguous") | F.coalesce(F.col("s_latest.rejected"), F.lit(False)) | F.col("line").isNotNull()
    change = (F.when(unsettled, "review").when(outcome == "missing", "insert").when(outcome == "changed", "update").otherwise("delete"))
    values = {c: F.col("s_row")[c] for c in COMPARED_COLUMNS} | {"updated_at": F.col("s_latest.updated_at")}
    values["line_of_business"] = F.initcap(values["line_of_business"])
    decided = differing.withColumn("change", change)
    return decided.select(*KEY, "change", *[F.when(F.col("change").isin("insert", "update"), values[c]).alias(c) for c in CHANGE_COLUMNS[3:]])


def apply_changes(target: DataFrame, changes: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """The target with ``changes`` made, in the target's columns and types.

    Lines under review keep all their rows, and every other line is held once.
    New and updated rows get ``loaded_at``, the present time by default.
    """
    keyed_target = target.withColumns({"p": clean_text("pol_number"), "l": F.col("line_no").cast("bigint")})
    keys = changes.select(F.col("pol_number").alias("change_p"), F.col("line_no").alias("change_l"), "change")
    same_key = F.col("p").eqNullSafe(F.col("change_p")) & F.col("l").eqNullSafe(F.col("change_l"))
    reviewed = keyed_target.join(keys.where("change = 'review'"), same_key, "left_semi").drop("p", "l")
    right = keyed_target.join(keys, same_key, "left_anti")
    newest = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("updated_at")
    once = keyed.latest_per_key(right, ["p", "l"], [newest]).drop("p", "l")
    made = changes.where(F.col("change").isin("insert", "update")).withColumn("loaded_at", F.current_timestamp() if loaded_at is None else loaded_at)
    typed = made.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema])
    return reviewed.unionByName(once).unionByName(typed)


def repair_target(source: DataFrame, target: DataFrame, path: str) -> Repair:
    """Writes ``changes``, the repaired ``target`` and ``closing`` below the new folder ``path``.

    ``closing`` counts the keys of each outcome when the source is compared with
    the repaired target, leaving out keys under review; all are ``same``.
    """
    spark = source.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    changes = stored(change_set(source, target), "changes")
    repaired = stored(apply_changes(target, changes), "target")
    compared = keyed.keyed_comparison(normalize(source, True).where(F.col("pol_number").isNotNull()), normalize(repaired, False), KEY, COMPARED_COLUMNS, "updated_at")
    reviews = changes.where("change = 'review'").select(F.col("pol_number").alias("p"), F.col("line_no").alias("l"))
    closing = keyed.outcome_counts(compared.join(reviews, F.col("pol_number").eqNullSafe(F.col("p")) & F.col("line_no").eqNullSafe(F.col("l")), "left_anti"))
    return Repair(changes, repaired, stored(closing, "closing"))


def target_repair(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Repairs ``policy_tgt`` from ``policy_src`` (see :func:`repair_target`) and returns the change set."""
    source, target = load(spark, tables_dir)
    return repair_target(source, target, path or work_dir(spark, "repair")).changes
