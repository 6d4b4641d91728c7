"""Column correspondences found from values, and the XML reconciliation's plan."""

from __future__ import annotations

from parity.operators.mapping import column_mapping, value_shares
from parity.plans import policy, survey
from tests.conftest import tables_dir


def test_renamed_survey_columns_are_recovered(spark):
    source, target = survey.load(spark, tables_dir("sf0.01"))
    renamed = target.toDF(*[f"c{i}" for i in range(len(target.columns))])
    got = {r["source_column"]: r["target_column"] for r in column_mapping(spark, source, renamed, "survey").collect()}
    # newcol holds one text in the source and numbers in the target: no value tells where it went.
    assert got == {c: f"c{i}" if c != "newcol" else None for i, c in enumerate(target.columns)}


def test_columns_with_one_set_of_values_differ_in_proportions(spark):
    rows = [("yes" if i < 3 else "no", "yes" if i < 8 else "no", None) for i in range(10)]
    source = spark.createDataFrame(rows, "often string, rarely string, never string")
    target = source.toDF("b", "a", "c")
    got = [tuple(r)[1:] for r in column_mapping(spark, source, target, "answers").collect()]
    assert got == [("often", "b", 1.0, False, True), ("rarely", "a", 1.0, False, True), ("never", None, 0.0, False, False)]


def test_policy_columns_are_matched(spark):
    """All keep their names but the time at which a row left the source, which the target calls the load time."""
    got = policy.column_mapping_inference(spark, tables_dir("sf0.01")).where("dataset = 'policy'").collect()
    assert [(r["source_column"], r["target_column"]) for r in got if not r["same_name"]] == [("extracted_at", "loaded_at")]


def test_values_of_all_columns_take_their_form_in_one_expression(spark):
    """An expression for each of many columns grows too long to be compiled."""
    def patterns(width):
        df = spark.range(3).selectExpr(*[f"concat(id, '/1/2024') AS c{i}" for i in range(width)])
        return value_shares(df)._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")
    assert 0 < patterns(12) == patterns(2)


def test_dates_and_times_meet_as_days(spark):
    day = "timestamp_ntz '2024-03-05 07:08:09.5'"
    df = spark.sql(f"SELECT {day} AS a, ' 3/5/2024 7:08' AS b, '2024-03-05T07:08' AS c, '13/45/2024' AS d, '12-A' AS e, CAST(NULL AS string) AS f")
    assert {r["column_name"]: r["v"] for r in value_shares(df).collect()} == {**dict.fromkeys("abc", "2024-03-05"), "d": "13/45/2024", "e": "12-a"}
