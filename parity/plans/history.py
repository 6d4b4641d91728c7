"""Jobs over histories: stored check results, and the loaded history of policy lines against the source's change log."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators.history import check_history, volume_alarms
from parity.operators.timeline import same_values, spans, with_neighbour
from parity.plans.tables import read_table, work_dir

#: What a change sets and a history row holds.
LINE_VALUES = ["state", "coverage_code", "agent_code", "status", "premium"]


def reconcile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each check of the stored suite runs first failed, how often, and whether it has been fixed since."""
    return check_history(read_table(spark, tables_dir, "check_history"))


def volume_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs in which a source's row count departs from its own past, whether or not the target agreed with it."""
    return volume_alarms(read_table(spark, tables_dir, "check_history"))


def line_states(changes: DataFrame) -> DataFrame:
    """What each change left its line with: ``line_id``, ``changed_at`` and ``state``, a struct of ``alive`` and the five values.

    Of several changes of a line at one instant only the one with the greatest
    ``change_id`` counts, so repeated deliveries don't matter. The values of a line that has
    ended are null.
    """
    alive = F.col("op") != "D"
    state = F.struct(alive.alias("alive"), *[F.when(alive, F.col(c)).alias(c) for c in LINE_VALUES])
    return changes.groupBy("line_id", "changed_at").agg(F.max_by(state, "change_id").alias("state"))


def true_periods(changes: DataFrame) -> DataFrame:
    """The history that the change log tells: ``line_id, valid_from, valid_to`` and the five values of each period.

    Changes that alter nothing don't start a period.
    """
    told = with_neighbour(line_states(changes), "line_id", "changed_at", "state", "before")
    new = F.when(F.col("before").isNull(), F.col("state.alive")).otherwise(~same_values(F.col("state"), F.col("before"), ["alive", *LINE_VALUES]))
    ends = with_neighbour(told.where(new).select("line_id", "changed_at", "state"), "line_id", "changed_at", "changed_at", "valid_to", after=True)
    return ends.where("state.alive").select("line_id", F.col("changed_at").alias("valid_from"), "valid_to", *[F.col("state")[c].alias(c) for c in LINE_VALUES])


def repair_history(changes: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Compares a loaded history with the change log and writes what to do as ``changes``, and the repaired ``history``, below ``path``.

    Returns one row for each true period, to ``keep`` or ``insert``, and one for each
    loaded row to ``delete``. Of several equal rows the one with the smallest
    ``history_id`` is kept. Inserted rows get new identifiers.
    """
    spark, period = history.sparkSession, ["line_id", "valid_from", "valid_to", *LINE_VALUES]
    told = true_periods(changes).select(F.lit(None).cast("bigint").alias("history_id"), *period, F.lit(True).alias("told"))
    both = told.unionByName(history.select("history_id", *period, F.lit(False).alias("told")))
    right = both.groupBy(*period).agg(F.max("told").alias("told"), F.min("history_id").alias("history_id")).where("told")
    right = right.select(F.when(F.col("history_id").isNull(), "insert").otherwise("keep").alias("change"), "history_id", *period)
    right.write.parquet(f"{path}/changes")
    kept = spark.read.parquet(f"{path}/changes").where("change = 'keep'").select("history_id")
    history.join(kept, "history_id", "left_anti").select(F.lit("delete").alias("change"), "history_id", *period).write.mode("append").parquet(f"{path}/changes")
    done = spark.read.parquet(f"{path}/changes")

    newest = history.agg(F.coalesce(F.max("history_id"), F.lit(0))).first()[0]
    added = done.where("change = 'insert'").withColumns({"history_id": F.monotonically_increasing_id() + newest + 1, "loaded_at": F.current_timestamp()})
    typed = added.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in history.schema])
    history.join(kept, "history_id", "left_semi").select(*history.columns).unionByName(typed).write.parquet(f"{path}/history")
    return done


def history_repair(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Which rows of ``line_history`` stay, which go and which are missing, by the log ``line_changes``."""
    return repair_history(read_table(spark, tables_dir, "line_changes"), read_table(spark, tables_dir, "line_history"), path or work_dir(spark, "history-repair"))


def load_outcomes(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Adds to every history row what the source said when it was loaded: ``outcome``, ``source_changed_at``, ``stale_since``.

    Only changes up to ``loaded_at`` count. A row is ``current`` if the last of
    them left its values, ``stale`` if an earlier one did, ``unknown`` if none left the line with values, and else
    ``wrong``. ``stale_since`` is when the source moved on from a stale row's values.
    """
    states = line_states(changes)
    followed = with_neighbour(states, "line_id", "changed_at", "changed_at", "next", after=True)
    at = [F.col("changed_at").alias("loaded_at"), F.lit(0).alias("__turn")]
    log = states.select("line_id", *at, F.struct("line_id", "changed_at", "state").alias("__change"))
    rows = history.withColumn("__turn", F.lit(1))
    last = with_neighbour(rows.unionByName(log, allowMissingColumns=True), "line_id", "loaded_at", "__change", "__last", "__turn").where("__turn = 1").drop("__change")
    held = F.struct(F.lit(True).alias("alive"), *LINE_VALUES)
    current = same_values(held, F.col("__last.state"), ["alive", *LINE_VALUES])
    # most rows were right when they were loaded, so only the others look further back
    settled = current & F.col("__last.line_id").isNotNull() & F.col("__last.changed_at").isNotNull()

    # the same look back among changes that left exactly the row's values
    alike = followed.where("state.alive").select("line_id", *[F.col("state")[c].alias(c) for c in LINE_VALUES], *at, F.struct("next").alias("__change"))
    alike = last.where(~settled).unionByName(alike, allowMissingColumns=True)
    alike = with_neighbour(alike, ["line_id", *LINE_VALUES], "loaded_at", "__change", "__match", "__turn").where("__turn = 1")
    began = states.where("state.alive").groupBy("line_id").agg(F.min("changed_at").alias("__began"))
    outcome = (F.when(F.col("__began").isNull() | (F.col("__began") > F.col("loaded_at")), "unknown").when(current, "current")
               .when(F.col("__match").isNotNull(), "stale").otherwise("wrong"))
    told = lambda frame, outcome, since: frame.select(*history.columns, outcome.alias("outcome"), F.col("__last.changed_at").alias("source_changed_at"), since.alias("stale_since"))
    return told(last.where(settled), F.lit("current"), F.lit(None)).unionByName(
        told(alike.join(began, "line_id", "left"), outcome, F.when(outcome == "stale", F.col("__match.next"))))


def stale_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tells stale rows of the loaded line history from wrong ones."""
    checked = load_outcomes(read_table(spark, tables_dir, "line_changes"), read_table(spark, tables_dir, "line_history"))
    return checked.select("history_id", "line_id", "outcome", "source_changed_at", "stale_since")


def validity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, overlaps and empty periods of each line in the loaded history.

    A gap is ``expected`` if the source had no such line at any time within it.
    """
    history = read_table(spark, tables_dir, "line_history")
    found = spans(history, "line_id", "valid_from", "valid_to").withColumnRenamed("key", "line_id")
    gaps = found.where("problem = 'gap'").select("line_id", F.col("span_from").alias("time"), F.lit(1).alias("turn"), F.struct("span_from", "span_to").alias("gap"))
    told = true_periods(read_table(spark, tables_dir, "line_changes"))
    told = told.select("line_id", F.col("valid_from").alias("time"), F.lit(0).alias("turn"), F.struct("valid_from", "valid_to").alias("period"))
    beside = with_neighbour(told.unionByName(gaps, allowMissingColumns=True), "line_id", "time", "period", "last", "turn")
    beside = with_neighbour(beside, "line_id", "time", "period", "next", "turn", after=True).where("gap is not null")
    # open periods have no end, so a comparison with it is null and the gap isn't expected
    idle = (F.col("last").isNull() | F.coalesce(F.col("last.valid_to") <= F.col("gap.span_from"), F.lit(False)))
    free = idle & (F.col("next").isNull() | (F.col("next.valid_from") >= F.col("gap.span_to")))
    columns = ["line_id", "problem", "span_from", "span_to", "most_rows", "expected"]
    gaps = beside.select("line_id", F.lit("gap").alias("problem"), "gap.*", F.lit(0).cast("bigint").alias("most_rows"), free.alias("expected"))
    empty = history.where("valid_to <= valid_from").select("line_id", F.lit("empty").alias("problem"), F.col("valid_from").alias("span_from"), F.lit(None).cast("timestamp_ntz").alias("span_to"),
                                                           F.lit(0).cast("bigint").alias("most_rows")).distinct()
    others = found.where("problem = 'overlap'").unionByName(empty).withColumn("expected", F.lit(False))
    return gaps.select(*columns).unionByName(others.select(*columns))


def hotspots(rows: DataFrame, fault: str, attributes: list[str], least_faults: int = 10, least_lift: int = 3) -> DataFrame:
    """Groups of rows, given by values of up to three ``attributes``, in which faults concentrate.

    A group needs ``least_faults``, a share of faults ``least_lift`` times
    that of all rows, and half as much again as that of every group given by
    only some of its values. No group has more faults than a simpler one that holds it,
    so groups with too few are dropped before any are compared. All figures come from
    one count of ``rows`` by all attributes.
    """
    sets = [names for size in (1, 2, 3) for names in combinations(sorted(attributes), size)]
    one_of = lambda names: F.struct(F.lit(",".join(names)).alias("attributes"), *[(F.col(a) if a in names else F.lit(None).cast("string")).alias(a) for a in attributes])
    counts = rows.groupBy(*attributes).agg(F.count("*").alias("n"), F.count_if(fault).alias("f"))
    everything = counts.agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    groups = (counts.select("n", "f", F.explode(F.array(*[one_of(s) for s in sets])).alias("g"))
              .groupBy("g").agg(F.sum("n").alias("rows"), F.sum("f").alias("faults")).where(F.col("faults") >= least_faults))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    simpler = {names: [s for s in sets if len(s) < len(names) and set(s) < set(names)] for names in sets}
    part = lambda names: F.struct(F.lit(",".join(names)).alias("attributes"), *[(F.col("g")[a] if a in names else F.lit(None).cast("string")).alias(a) for a in attributes])
    parts = F.coalesce(*[F.when(F.col("g.attributes") == ",".join(names), F.array(*[part(s) for s in inner])) for names, inner in simpler.items() if inner])
    inner = groups.select(F.col("g").alias("inner"), F.col("rows").alias("inner_rows"), F.col("faults").alias("inner_faults"))
    explained = (groups.select("*", F.explode(parts).alias("inner")).join(inner, "inner")
                 .where(2 * exact("faults") * exact("inner_rows") < 3 * exact("inner_faults") * exact("rows")).select("g").distinct())
    high = exact("faults") * exact("n") >= exact("rows") * (least_lift * F.col("f")).cast("decimal(19,0)")
    share = F.col("faults") / F.col("rows")
    found = groups.crossJoin(F.broadcast(everything)).where(high)
    return found.join(explained, "g", "left_anti").select("g.*", "rows", "faults", share.alias("share"), (share / (F.col("f") / F.col("n"))).alias("lift"))


def fault_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the wrong values of the loaded line history concentrate, such as one agent in one state."""
    checked = load_outcomes(read_table(spark, tables_dir, "line_changes"), read_table(spark, tables_dir, "line_history"))
    found = checked.select("agent_code", "coverage_code", "state", "status", (F.col("outcome") == "wrong").alias("wrong"))
    return hotspots(found, "wrong", ["agent_code", "coverage_code", "state", "status"])
