"""Target repair, premium bridge, referential audit, check histories and contract drafts on small rows made up for the tests."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from parity.operators import counts
from parity.operators.drafts import contract_rows, draft_contract
from parity.operators.history import check_history
from parity.operators.relations import MAX_SENT_VALUES, Relation, audit_relations, orphan_rows
from parity.operators.schemas import contract_table
from parity.plans import bridge, policy, repair
from parity.plans.tables import read_table
from tests.conftest import tables_dir


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_failing_sql_gives_the_same_detail_on_every_run(spark):
    rows = spark.createDataFrame([(str(i) if i % 3 else f"text {i}",) for i in range(50)], "amount string").repartition(8)
    for sql in ("select count(1) from table where cast(amount as int) > 3", "select count(1) from table where absent > 0", "drop table x"):
        first, second = (counts.sql_count_check(rows, rows, sql).collect() for _ in range(2))
        assert first == second and first[0]["status"] == "ERROR"
        assert first[0]["detail"].split(": ")[1].isupper() or "," in first[0]["detail"]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repaired_target_agrees_with_the_source(spark, name):
    source, target = policy.load(spark, tables_dir(name))
    done = repair.repair_target(source, target, new_folder())
    assert done.target.schema.simpleString() == target.schema.simpleString()
    closing = {r["outcome"]: r["keys"] for r in done.closing.collect()}
    assert closing.pop("same") > 0 and not any(closing.values())
    reviews = {tuple(r) for r in done.changes.where("change = 'review'").select("pol_number", "line_no").collect()}
    key = lambda df: df.select(F.trim("pol_number"), F.col("line_no").cast("bigint"))
    before, after = (sorted(map(tuple, key(df).collect()), key=repr) for df in (target, done.target))
    assert [k for k in after if k in reviews] == [k for k in before if k in reviews]
    rest = [k for k in after if k not in reviews]
    assert len(rest) == len(set(rest))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_bridge_adds_up(spark, name):
    amounts = {r["step"]: r["amount"] for r in bridge.premium_bridge(spark, tables_dir(name)).collect()}
    total = amounts.pop("target_total")
    assert len(amounts) == 9 and sum(amounts.values()) == total


def test_bridge_of_empty_sides(spark):
    nothing = spark.createDataFrame([], "key string, version int, amount decimal(12,2)")
    assert {(r["items"], r["amount"]) for r in bridge.measure_bridge(nothing, nothing).collect()} == {(0, 0)}
    assert bridge.measure_bridge(nothing, nothing).count() == 10


def test_orphans_are_counted_and_stored(spark):
    parents, all_parents = ([(i,) for i in range(n)] for n in (8, 10))
    random.seed(2)
    children = [(random.choice([None, *range(12)]), i) for i in range(300)] + [(9, i) for i in range(200)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    child = frame(children, "up int, `a.b` int")
    relations = [Relation("child", "up", "parent", "id"), Relation("child", "a.b", "child", "a.b")]
    path = new_folder()
    report = audit_relations(spark, {"child": child, "parent": frame(parents, "id bigint")}, {"child": child, "parent": frame(all_parents, "id bigint")}, relations, path)
    orphans = [c for c in children if c[0] is not None and c[0] >= 8]
    expected = (len(orphans), len({c[0] for c in orphans}), sum(c[0] >= 10 for c in orphans), sum(c[0] is None for c in children), "FAIL")
    assert {tuple(r)[1:2] + tuple(r)[3:] for r in report.collect()} == {("up", *expected), ("a.b", 0, 0, 0, 0, "PASS")}
    stored = spark.read.parquet(f"{path}/orphans/child.up")
    assert sorted(tuple(r) for r in stored.collect()) == sorted((*c, "parent") for c in orphans)


def test_orphan_rows_are_found_where_they_lie(spark):
    child = spark.createDataFrame([(random.choice([None, *range(12)]), i) for i in range(300)], "up int, line int")
    path = new_folder()  # stored in files too large for Spark to send them by itself
    spark.range(8, 12).select(F.col("id").cast("string").alias("value")).write.parquet(path)
    values, parent = spark.read.parquet(path), spark.createDataFrame([], "id bigint")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few, many = (orphan_rows(Relation("child", "up", "parent", "id"), child, parent, values, keys) for keys in (4, MAX_SENT_VALUES + 1))
        plan = few._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert sorted(few.collect()) == sorted(many.collect()) == sorted(r for r in child.collect() if r["up"] is not None and r["up"] >= 8)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def histories(rows):
    """Each check's runs walked through in order."""
    out = {}
    for check in {r[:2] for r in rows}:
        runs = sorted({r[2:] for r in rows if r[:2] == check}, key=lambda r: r[:2])
        verdicts = [(at, run, status != "PASS") for at, run, status in runs if status in ("PASS", "FAIL", "ERROR")]
        failures = [i for i, v in enumerate(verdicts) if v[2]]
        fixed = verdicts[failures[-1] + 1:][:1] if failures else []
        first = verdicts[failures[0]] if failures else (None, None)
        out[check] = (len(runs), len(failures), sum(i == 0 or not verdicts[i - 1][2] for i in failures), first[1], first[0],
                      *((fixed[0][1], fixed[0][0]) if fixed else (None, None)), "clean" if not failures else "fixed" if fixed else "failing")
    return out


def test_check_histories(spark):
    random.seed(4)
    start = datetime(2026, 1, 1)
    rows = [(f"case {c}", "row_count", start + timedelta(hours=random.randrange(200)), run, random.choice(["PASS"] * c + ["FAIL", "ERROR", "SKIPPED", None]))
            for c in range(12) for run in range(random.randrange(1, 60))]
    rows += rows[::7] + [("skipped only", "sql_count", start, 1, "SKIPPED")]
    frame = spark.createDataFrame(rows, "case_name string, check_name string, run_at timestamp_ntz, run_id bigint, status string").repartition(5)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in check_history(frame).collect()}
    assert got == histories(rows)


def test_drafted_types(spark):
    columns = {"whole": ["1", "-2", " 3 ", "NA", None], "long": ["9223372036854775808", "1"], "money": ["1,234.5", "-0.25", "7"], "code": ["007", "12"], "zero": ["0", "0.5"],
               "date": ["2/29/2024", "12/1/2025"], "no date": ["2/29/2023"], "time": ["1/2/2026 3:04", ""], "mixed": ["1/2/2026", "1/2/2026 3:04"], "none": ["NA", " "],
               "huge": ["1" * 38, "0.1"], "a.b": [".5"]}
    rows = [tuple(v[i] if i < len(v) else None for v in columns.values()) + (i,) for i in range(5)]
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns) + ", kept int")
    draft = draft_contract(table, "t")
    types = {r["column_name"]: r["declared_type"] for r in draft.collect()}
    assert types == {"whole": "bigint", "long": "decimal(19,0)", "money": "decimal(6,2)", "code": "string", "zero": "decimal(2,1)", "date": "date", "no date": "string",
                     "time": "timestamp", "mixed": "string", "none": "string", "huge": "string", "a.b": "string", "kept": "int"}
    read = {r["column_name"]: r["declared_type"] for r in contract_table(contract_rows(draft)).collect()}
    assert read == types
    assert [r["required"] for r in draft.where("column_name in ('kept', 'whole')").orderBy("ordinal").collect()] == [False, True]
    assert draft_contract(table.limit(0), "t").where("declared_type <> 'string'").count() == 1


def test_draft_of_stored_tables_is_written_as_sheets(spark):
    from parity.plans.schema import contract_draft
    path = new_folder()
    draft = contract_draft(spark, tables_dir("sf0.001"), path)
    sheets = contract_table(spark.read.parquet(f"{path}/contract_cells"))
    assert sheets.count() == draft.count() == sum(len(read_table(spark, tables_dir("sf0.001"), t).columns) for t in ("policy_src", "survey_src"))
