"""How checks fared over many stored runs.

A case's whole history is never sorted in one task. Runs are first summed up by
day: how the day begins and ends, how often a check broke within it, and which
failure and repair matter later. Days then merge into a history, as two neighbouring
summaries hold all that their union needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.results import ERROR, FAIL, PASS


def _first(items: Column, keep) -> Column:
    """The first item that ``keep`` takes, or null."""
    return F.get(F.filter(items, keep), 0)


def _breaks(items: Column, fails: str, failed_before: str) -> Column:
    """Items that begin with a failure without one right before them."""
    return F.size(F.filter(items, lambda x, i: x[fails] & ~F.coalesce(F.get(items, i - 1)[failed_before], F.lit(False))))


def check_history(results: DataFrame) -> DataFrame:
    """One row for each ``case_name`` and ``check_name`` in stored ``results``.

    Runs are ordered by ``run_at``, then ``run_id``; exact repeats count once.
    FAIL and ERROR are failures, PASS is a pass, and anything else is no
    verdict and only counts in ``runs``. ``breaks`` are failures after a pass or at the start.
    The fixing run is the first pass after the last failure.
    """
    check, at = ["case_name", "check_name"], F.struct("run_at", "run_id").alias("at")
    failed = F.when(F.col("status").isin(FAIL, ERROR), True).when(F.col("status") == PASS, False)
    runs = results.select(*check, at, "status").distinct().select(*check, F.to_date("at.run_at").alias("day"), "at", failed.alias("failed"))

    days = runs.groupBy(*check, "day").agg(F.count("*").alias("runs"), F.sort_array(F.collect_list(F.when(F.col("failed").isNotNull(), F.struct("at", "failed")))).alias("v"))
    days = days.withColumn("last_failure", F.try_element_at(F.filter("v", lambda x: x["failed"]), F.lit(-1))["at"])
    fixed = _first(F.col("v"), lambda x: ~x["failed"] & (F.col("last_failure").isNull() | (x["at"] > F.col("last_failure"))))["at"]
    day = F.struct("day", F.get("v", 0)["failed"].alias("begins"), F.try_element_at("v", F.lit(-1))["failed"].alias("ends"),
                   _breaks(F.col("v"), "failed", "failed").alias("breaks"), F.size(F.filter("v", lambda x: x["failed"])).alias("failures"),
                   _first(F.col("v"), lambda x: x["failed"])["at"].alias("first_failure"), fixed.alias("fixed"))
    history = days.select(*check, "runs", day.alias("d")).groupBy(*check).agg(
        F.sum("runs").alias("runs"), F.sort_array(F.collect_list(F.when(F.col("d.begins").isNotNull(), F.col("d")))).alias("d"))

    total = lambda name: F.aggregate("d", F.lit(0).cast("bigint"), lambda sum_, x: sum_ + x[name])
    # a day that begins with a failure breaks nothing if the check already failed when the day before ended
    continued = F.size(F.filter("d", lambda x, i: x["begins"] & F.coalesce(F.get("d", i - 1)["ends"], F.lit(False))))
    last_bad_day = F.array_max(F.transform(F.filter("d", lambda x: x["failures"] > 0), lambda x: x["day"]))
    history = history.select(*check, "runs", total("failures").alias("failed_runs"), (total("breaks") - continued).alias("breaks"),
                             _first(F.col("d"), lambda x: x["failures"] > 0)["first_failure"].alias("first"), last_bad_day.alias("bad_day"), "d")
    repaired = _first(F.col("d"), lambda x: (x["day"] >= F.col("bad_day")) & x["fixed"].isNotNull())["fixed"]
    state = F.when(F.col("failed_runs") == 0, "clean").when(F.col("fix").isNotNull(), "fixed").otherwise("failing")
    return history.withColumn("fix", repaired).select(
        *check, "runs", "failed_runs", "breaks", F.col("first.run_id").alias("first_failed_run"), F.col("first.run_at").alias("first_failed_at"),
        F.col("fix.run_id").alias("fixed_run"), F.col("fix.run_at").alias("fixed_at"), state.alias("state"))



def volume_alarms(results: DataFrame, runs: int = 14, least_runs: int = 7, percent: int = 10) -> DataFrame:
    """Compares each case's source row count with the median of up to ``runs`` runs before it.

    One row for each ``case_name`` and ``run_id`` with a stored row count;
    copies count once. ``expected`` and ``deviation`` are null with fewer than
    ``least_runs`` runs before. ``alarm`` means more than ``percent`` above or
    below. Later runs never change a row.
    """
    counts = results.where((F.col("check_name") == "row_count") & F.col("source_value").isNotNull()).select("case_name", "run_id", "run_at", "status", "source_value").distinct()
    # a case has one such row for each run, so its rows in order are few
    before = Window.partitionBy("case_name").orderBy("run_at", "run_id").rowsBetween(-runs, -1)
    seen = F.sort_array(F.collect_list("source_value").over(before))
    middle = counts.withColumn("seen", seen).withColumn("size", F.size("seen")).withColumn(
        "twice", F.when(F.col("size") >= least_runs, F.expr("seen[(size - 1) div 2] + seen[size div 2]")))
    # whole numbers, so that exactly ten per cent is no alarm; twice the median avoids halves
    gap = F.abs(2 * F.col("source_value") - F.col("twice"))
    expected = F.col("twice") / 2
    positive = F.col("twice") > 0
    return middle.select("case_name", "run_id", "run_at", "status", "source_value", expected.alias("expected"),
                         F.when(positive, (F.col("source_value") - expected) / expected).alias("deviation"),
                         F.coalesce(positive & (100 * gap > percent * F.col("twice")), F.lit(False)).alias("alarm"))
