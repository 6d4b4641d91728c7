"""Checks over the project's dataset pairs, as stored.

Pairs: ``policy`` (policy_src, policy_tgt), ``survey`` (survey_src,
survey_tgt) and ``policy_self`` (policy_tgt against itself, a check that
must pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.hashing import fingerprint
from parity.functions.sqlbind import sql_compare_rows as _sql_compare_rows
from parity.functions.sqlbind import sql_each_side as _sql_each_side
from parity.operators import counts, profiles, rows
from parity.plans import suite as suite_plan
from parity.plans.tables import read_table
from parity.results import union_all


def _pair(spark: SparkSession, tables_dir: str, source: str, target: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, source), read_table(spark, tables_dir, target)


def row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the policy and survey pairs, repeats included."""
    return union_all([counts.row_count_check(*_pair(spark, tables_dir, "policy_src", "policy_tgt"), "policy"),
                      counts.row_count_check(*_pair(spark, tables_dir, "survey_src", "survey_tgt"), "survey")])


def duplicate_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups per side: policy keyed on (pol_number, line_no), survey on all columns."""
    ps, pt = _pair(spark, tables_dir, "policy_src", "policy_tgt")
    ss, st = _pair(spark, tables_dir, "survey_src", "survey_tgt")
    return union_all([counts.duplicate_count_check(ps, pt, "policy", keys=["pol_number", "line_no"]),
                      counts.duplicate_count_check(ss, st, "survey")])


def _survey_answers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    s, t = _pair(spark, tables_dir, "survey_src", "survey_tgt")
    cols = s.columns[1:27]
    return s.select(*cols), t.select(*cols)


def table_compare_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row found in the target, counting repeats: survey answers and policy_tgt with itself."""
    t = read_table(spark, tables_dir, "policy_tgt")
    return union_all([rows.table_compare_check(*_survey_answers(spark, tables_dir), "survey"),
                      rows.table_compare_check(t, t, "policy_self")])


def table_fingerprint_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each pair holds the same multiset of rows, decided by
    order-insensitive fingerprints (one aggregate pass per side, no shuffle)."""
    s, t = _survey_answers(spark, tables_dir)
    p = read_table(spark, tables_dir, "policy_tgt")
    out = []
    for name, (a, b) in {"survey": (s, t), "policy_self": (p, p)}.items():
        fa = fingerprint(a).select(*[F.col(c).alias("s_" + c) for c in ("rows", "fp1", "fp2")])
        fb = fingerprint(b).select(*[F.col(c).alias("t_" + c) for c in ("rows", "fp1", "fp2")])
        both = fa.unionByName(fb, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in ("s_rows", "s_fp1", "s_fp2", "t_rows", "t_fp1", "t_fp2")])
        same = ((F.col("s_rows") == F.col("t_rows")) & F.col("s_fp1").eqNullSafe(F.col("t_fp1"))
                & F.col("s_fp2").eqNullSafe(F.col("t_fp2")))
        out.append(both.select(F.lit(name).alias("dataset"), F.col("s_rows").cast("bigint").alias("source_rows"),
                               F.col("t_rows").cast("bigint").alias("target_rows"), same.alias("same")))
    return union_all(out)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, blank and NA counts per column on both sides of each pair."""
    frames = []
    for dataset, (src, tgt) in {"policy": ("policy_src", "policy_tgt"), "survey": ("survey_src", "survey_tgt")}.items():
        s, t = _pair(spark, tables_dir, src, tgt)
        frames += [profiles.null_profile(s, dataset, "source"), profiles.null_profile(t, dataset, "target")]
    return union_all(frames)


def select_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suite sheet as typed cases with a disposition and reason."""
    return suite_plan.select_cases(read_table(spark, tables_dir, "suite_cases"))


def suite_sql(spark: SparkSession, tables_dir: str, case_name: str) -> str:
    """The SQL text of one suite case (control data: a single cell)."""
    cases = suite_plan.select_cases(read_table(spark, tables_dir, "suite_cases"))
    found = cases.where(F.col("case_name") == case_name).select("sql").limit(1).collect()
    if not found or found[0][0] is None:
        raise ValueError(f"suite case {case_name} has no SQL")
    return found[0][0]


# Suite case whose duplicate-finding query is run on each policy side.
DUPLICATES_CASE = "TC04_policy_dups"
# Suite case whose status comparison is run over both policy sides at once.
STATUS_COMPARE_CASE = "TC15_policy_status_compare"


def sql_each_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suite's duplicate-finding query run on policy_src, then on policy_tgt."""
    s, t = _pair(spark, tables_dir, "policy_src", "policy_tgt")
    a, b = _sql_each_side(spark, s, t, suite_sql(spark, tables_dir, DUPLICATES_CASE))
    return a.select(F.lit("source").alias("side"), *a.columns).unionByName(
        b.select(F.lit("target").alias("side"), *b.columns))


def sql_compare_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suite's status comparison over both policy sides: every row a discrepancy."""
    s, t = _pair(spark, tables_dir, "policy_src", "policy_tgt")
    return _sql_compare_rows(spark, s, t, suite_sql(spark, tables_dir, STATUS_COMPARE_CASE))
