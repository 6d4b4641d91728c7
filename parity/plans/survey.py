"""Reconciliation jobs for the survey extract: ``survey_src`` against ``survey_tgt``.

Both sides have the same 28 columns in the same order. The source
``Timestamp`` carries minutes and the target's only a date; ``newcol`` is
text in the source and an integer in the target.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators.groups import group_count_reconcile
from parity.operators.profiles import distribution_drift
from parity.operators.profiles import value_frequency_diff as _value_frequency_diff
from parity.operators.rows import aligned_missing_rows, missing_rows as _missing_rows
from parity.plans.pairs import full_reconcile
from parity.plans.tables import read_table

SOURCE, TARGET = "survey_src", "survey_tgt"
log = logging.getLogger(__name__)


def load(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The survey source and target tables as stored."""
    return read_table(spark, tables_dir, SOURCE), read_table(spark, tables_dir, TARGET)


def answer_columns(df: DataFrame) -> list[str]:
    """The shared answer columns: ``Age`` through ``comments`` (positions 2 to 27)."""
    return df.columns[1:27]


def missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey source rows the target lacks, over the answer columns, as bags."""
    s, t = load(spark, tables_dir)
    cols = answer_columns(s)
    return _missing_rows(s.select(*cols), t.select(*cols))


def extra_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey target rows the source lacks, over the answer columns, as bags."""
    s, t = load(spark, tables_dir)
    cols = answer_columns(s)
    return _missing_rows(t.select(*cols), s.select(*cols))


def type_aligned_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-width source minus target, with ``newcol`` compared as text.

    Every coercion made to line the sides up is logged (and available from
    :func:`type_alignment_notes`).
    """
    s, t = load(spark, tables_dir)
    diff, notes = aligned_missing_rows(s, t)
    for note in notes:
        log.info("survey compare coerced column %s", note)
    return diff


def type_alignment_notes(spark: SparkSession, tables_dir: str) -> list[str]:
    """The coercions :func:`type_aligned_missing_rows` makes, in words."""
    s, t = load(spark, tables_dir)
    return aligned_missing_rows(s, t)[1]


def survey_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reconciliation of the survey pair, as five verdict rows."""
    s, t = load(spark, tables_dir)
    return full_reconcile(s, t, "survey")


def timestamp_grain_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day on each side, parsing each side's own timestamp grain."""
    s, t = load(spark, tables_dir)
    s_day = F.to_date(F.try_to_timestamp("Timestamp", F.lit("M/d/yyyy H:mm")))
    t_day = F.try_to_date("Timestamp", "M/d/yyyy")
    return group_count_reconcile(s, t, {"day": (s_day, t_day)}, with_status=False) \
        .select("day", "source_rows", "target_rows", "diff")


def value_frequency_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer values whose row counts changed in the load, per column."""
    s, t = load(spark, tables_dir)
    t_types = dict(t.dtypes)
    cols = [c for c, ty in s.dtypes if ty == "string" and t_types.get(c) == "string" and c != "Timestamp"]
    return _value_frequency_diff(s, t, cols)


def survey_distribution_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index of every shared text answer column: how far
    each answer's distribution moved in the load, beyond exact row differences."""
    s, t = load(spark, tables_dir)
    t_types = dict(t.dtypes)
    cols = [c for c, ty in s.dtypes if ty == "string" and t_types.get(c) == "string" and c != "Timestamp"]
    return distribution_drift(s, t, cols)
