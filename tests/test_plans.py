"""Physical plans: shuffles, pruning, pushdown and no Python in the checks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from parity.functions.sqlbind import bind_sql
from parity.operators import counts, rows
from parity.plans import policy, survey
from parity.plans.tables import read_table
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_bag_difference_shuffles_rows_once(spark):
    folder = tables_dir("sf0.001")
    s, t = survey.load(spark, folder)
    plan = _formatted(rows.bag_difference_size(s, t))
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 1, plan


def test_row_count_reads_no_columns(spark):
    folder = tables_dir("sf0.001")
    s, t = policy.load(spark, folder)
    plan = _formatted(counts.row_count_check(s, t, "p"))
    assert plan.count("ReadSchema: struct<>") == 2


def test_user_sql_filters_reach_the_scan(spark):
    folder = tables_dir("sf0.001")
    s, _ = policy.load(spark, folder)
    q = bind_sql(spark, "select count(1) from table where status = 'Active'", table=s)
    plan = _formatted(q)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Active)]" in plan
    assert "ReadSchema: struct<status:string>" in plan


def test_checks_run_without_python_udfs(spark):
    folder = tables_dir("sf0.001")
    for job in (policy.keyed_row_diff, policy.cosmetic_diff_counts, policy.normalized_row_diff,
                policy.policy_reconcile, survey.survey_reconcile, policy.measure_sum_reconcile):
        plan = _plan(job(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_a_dataset_compared_with_itself_is_read_once(spark):
    t = read_table(spark, tables_dir("sf0.001"), "policy_tgt")
    check = rows.aligned_compare_check(t, read_table(spark, tables_dir("sf0.001"), "policy_tgt"))
    assert _formatted(check).count("ReadSchema") == 1
    assert check.select("status", "diff_count").collect() == [("PASS", 0)]
    # its values are still computed, so that broken ones don't pass
    broken = t.select(F.raise_error(F.lit("broken")).cast("string").alias("a"))
    with pytest.raises(Exception, match="broken"):
        rows.table_compare_check(broken, broken).collect()
