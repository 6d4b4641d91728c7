"""Checks on inputs that easily give a wrong verdict: clashing names, unequal number types, unbalanced SQL, missing keys."""

from __future__ import annotations

import pytest

from parity.functions.sqlbind import bind_sql
from parity.operators.counts import duplicate_count_check, duplicate_groups, sql_count_check
from parity.operators.rows import table_compare_check
from parity.plans import policy
from tests.conftest import tables_dir


def test_duplicates_by_a_column_named_n(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "n int")
    assert [tuple(r) for r in duplicate_groups(df).collect()] == [(1, 2)]
    assert duplicate_count_check(df, df).collect()[0]["status"] == "PASS"


def test_whole_numbers_beyond_double_precision_differ(spark):
    exact = spark.createDataFrame([(9007199254740993,)], "v bigint")
    rounded = spark.createDataFrame([(9007199254740992.0,)], "v double")
    assert table_compare_check(exact, rounded).collect()[0]["status"] == "FAIL"
    even = spark.createDataFrame([(9007199254740992,)], "v bigint")
    assert table_compare_check(even, rounded).collect()[0]["status"] == "PASS"


def test_two_count_columns_are_an_error(spark):
    df = spark.createDataFrame([(1,)], "v int")
    assert sql_count_check(df, df, "select count(1), count(1) from table").collect()[0]["status"] == "ERROR"


def test_sql_that_closes_a_bracket_it_did_not_open_is_refused(spark):
    df = spark.createDataFrame([(1,)], "v int")
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        bind_sql(spark, "select 1) union all (select 2", table=df)


def test_lines_without_a_policy_number_are_linked(spark):
    source = spark.read.parquet(tables_dir("sf0.01") + "/policy_src.parquet")
    keyless = source.where("pol_number is null").select("line_no").distinct().count()
    links = policy.record_match_model(spark, tables_dir("sf0.01")).where("source_pol_number is null").collect()
    assert keyless and len(links) >= keyless
    assert all(r["linked"] and r["source_line_no"] == r["target_line_no"] for r in links)
