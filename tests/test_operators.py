"""Operators on small inputs built here, including NULLs, repeats and odd names."""

from __future__ import annotations

import unicodedata
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parity.functions.hashing import fingerprint
from parity.functions.sqlbind import bind_sql, clean_statement, sql_compare_rows
from parity.functions.text import nfc, parse_amount, parse_us_date
from parity.operators import counts, keyed, rows, schemas
from parity.operators.rows import replicate
from parity.results import RESULT_COLUMNS

PAIR = "a string, b bigint"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_count_check_counts_repeats_and_null_rows(spark):
    s = spark.createDataFrame([("x", 1), ("x", 1), (None, None)], PAIR)
    t = spark.createDataFrame([("x", 1)], PAIR)
    r = counts.row_count_check(s, t, "p").collect()[0]
    assert (r.status, r.source_value, r.target_value, r.diff_count) == ("FAIL", 3, 1, 2)
    assert list(counts.row_count_check(s, t, "p").columns) == RESULT_COLUMNS


def test_row_count_check_two_empty_sides_pass_and_are_flagged(spark):
    e = spark.createDataFrame([], PAIR)
    r = counts.row_count_check(e, e, "p").collect()[0]
    assert (r.status, r.source_value, r.target_value, r.detail) == ("PASS", 0, 0, "both sides empty")


def test_duplicate_count_counts_groups_and_equal_nonzero_passes(spark):
    s = spark.createDataFrame([("x", 1)] * 3 + [(None, 2)] * 2 + [("y", 3)], PAIR)
    t = spark.createDataFrame([("z", 1)] * 2 + [("w", 9)] * 4, PAIR)
    r = counts.duplicate_count_check(s, t, "p", keys=["a"]).collect()[0]
    assert (r.status, r.source_value, r.target_value) == ("PASS", 2, 2)


def test_missing_rows_is_bag_difference(spark):
    s = spark.createDataFrame([("a", 1)] * 3 + [(None, None), ("", 2)], PAIR)
    t = spark.createDataFrame([("a", 1), (None, None), (None, 2)], PAIR)
    got = Counter(_rows(rows.missing_rows(s, t)))
    assert got == Counter({("a", 1): 2, ("", 2): 1})


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "", None]), st.integers(0, 2)), max_size=12),
       st.lists(st.tuples(st.sampled_from(["a", "b", "", None]), st.integers(0, 2)), max_size=12))
def test_missing_rows_equals_counter_subtraction(spark, left, right):
    s = spark.createDataFrame(left, PAIR)
    t = spark.createDataFrame(right, PAIR)
    assert Counter(_rows(rows.missing_rows(s, t))) == Counter(left) - Counter(right)
    n = rows.bag_difference_size(s, t).collect()[0].n
    assert n == sum((Counter(left) - Counter(right)).values())


def test_replicate_spreads_large_copy_counts(spark):
    df = spark.createDataFrame([("hot", 25), ("cold", 2), ("none", 0)], "k string, n bigint")
    got = Counter(r.k for r in replicate(df, "n", chunk=4).collect())
    assert got == Counter({"hot": 25, "cold": 2})


def test_table_compare_ignores_extra_target_rows(spark):
    s = spark.createDataFrame([("a", 1)], PAIR)
    t = spark.createDataFrame([("a", 1), ("b", 2)], PAIR)
    r = rows.table_compare_check(s, t, "p").collect()[0]
    assert (r.status, r.diff_count, r.source_value) == ("PASS", 0, None)


def test_alignment_compares_text_against_numbers_and_dates(spark):
    s = spark.createDataFrame([("7", "2026-01-02", 5)], "x string, d string, n bigint")
    t = spark.createDataFrame([(7, None, 5)], "x int, d date, n int").withColumn("d", F.to_date(F.lit("2026-01-02")))
    diff, notes = rows.aligned_missing_rows(s, t)
    assert diff.count() == 0
    assert any("x" in n and "text" in n for n in notes)


def test_alignment_rejects_unequal_widths(spark):
    with pytest.raises(ValueError):
        rows.align_by_position(spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(1, 2)], "a int, b int"))


def test_evidence_sample_is_sorted_nulls_first_and_bounded(spark):
    df = spark.createDataFrame([(f"k{i:02d}", i) for i in range(30)] + [(None, 99)], PAIR)
    out = rows.evidence_sample(df, rows=5).collect()
    assert [r.rank for r in out] == [1, 2, 3, 4, 5]
    assert out[0].a is None and out[1].a == "k00"


# ----------------------------------------------------------------- SQL binding

def test_bind_sql_handles_comment_semicolon_braces_and_nested_with(spark):
    df = spark.createDataFrame([("AG12345",), ("x",)], "code string")
    sql = "with t as (select * from table) select count(1) from t where code rlike '^AG[0-9]{5}$'; -- trailing"
    assert bind_sql(spark, sql, table=df).collect()[0][0] == 1
    assert clean_statement("  select 1 ;  ") == "select 1"
    assert spark.catalog.listTables() == [] or all(not t.name.startswith("parity_") for t in spark.catalog.listTables())


def test_bind_sql_refuses_statements_that_are_not_queries(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(Exception):
        bind_sql(spark, "drop table policy_tgt", table=df)


def test_sql_compare_rows_makes_repeated_names_unique(spark):
    s = spark.createDataFrame([(1,)], "id int")
    t = spark.createDataFrame([(1,)], "id int")
    out = sql_compare_rows(spark, s, t, "select * from table1 join table on table1.id = table.id")
    assert out.columns == ["id", "id_2"]


def test_sql_count_check_errors_on_several_rows(spark):
    s = spark.createDataFrame([("a",), ("b",)], "g string")
    r = counts.sql_count_check(s, s, "select g, count(*) from table group by g", "p").collect()[0]
    assert r.status == "ERROR" and r.source_value is None


def test_sql_count_check_reads_aliased_single_column(spark):
    s = spark.createDataFrame([("a",), ("b",)], "g string")
    t = spark.createDataFrame([("a",)], "g string")
    r = counts.sql_count_check(s, t, "select count(*) as n from table", "p").collect()[0]
    assert (r.status, r.source_value, r.target_value) == ("FAIL", 2, 1)


# --------------------------------------------------------------- text and values

def test_nfc_and_parsers(spark):
    decomposed = unicodedata.normalize("NFD", "Zoë")
    df = spark.createDataFrame([(decomposed, "12,345.67", "2/29/2024"), (None, "NA", "2/30/2026"),
                                ("plain", "1.555", "13/1/2026"), ("x", " -47.60 ", "1/9/2026")],
                               "s string, p string, d string")
    out = df.select(nfc("s").alias("s"), parse_amount("p").alias("p"), parse_us_date("d").alias("d")).collect()
    assert out[0].s == unicodedata.normalize("NFC", "Zoë") and out[1].s is None
    assert [r.p for r in out] == [Decimal("12345.67"), None, None, Decimal("-47.60")]
    assert [str(r.d) if r.d else None for r in out] == ["2024-02-29", None, None, "2026-01-09"]


def test_fingerprint_distinguishes_null_positions_and_is_order_free(spark):
    a = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    b = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string").repartition(3)
    c = spark.createDataFrame([("a", None), ("a", None)], "x string, y string")
    d = spark.createDataFrame([("", None), (None, "a")], "x string, y string")
    fa, fb, fc, fd = (tuple(fingerprint(df).collect()[0]) for df in (a, b, c, d))
    assert fa == fb and fa != fc and fa != fd


# ------------------------------------------------------------------- schemas

def _catalog(spark, target_schema: str):
    base = spark.createDataFrame([], "id bigint, name string, bal double")
    return schemas.schema_catalog(spark, {"d": (base, spark.createDataFrame([], target_schema))}, full=True)


@pytest.mark.parametrize("target,count,equal,names", [
    ("id bigint, name string, bal double", "PASS", "PASS", 0),
    ("id bigint, name string", "FAIL", "FAIL", 1),
    ("id bigint, label string, bal double", "PASS", "FAIL", 2),
    ("ID bigint, name string, bal double", "PASS", "FAIL", 0),
    ("name string, id bigint, bal double", "PASS", "FAIL", 0),
    ("id int, name string, bal double", "PASS", "FAIL", 0),
])
def test_schema_drift_variants(spark, target, count, equal, names):
    cat = _catalog(spark, target)
    assert schemas.column_count_check(cat).collect()[0].status == count
    assert schemas.schema_equality_check(cat).collect()[0].status == equal
    assert schemas.column_name_diff(cat).count() == names


def test_schema_drift_report_classifies_changes(spark):
    cat = _catalog(spark, "ID bigint, bal decimal(12,2), extra string")
    got = {(r.column_name, r.change) for r in schemas.schema_drift_report(cat).collect()}
    assert got == {("id", "case_changed"), ("name", "dropped"), ("bal", "retyped"), ("extra", "added")}


def test_contract_rules_last_row_wins_and_type_outcomes(spark):
    cells = spark.createDataFrame([
        ("d", 1, "id", "LongType"), ("d", 2, "name", "varchar(25)"), ("d", 3, "nation", "string"),
        ("d", 4, "nation", "int"), ("d", 5, "bal", "Decimal(12,2)"), ("d", 6, "phone", "string"),
        ("d", 7, None, None), ("d", 8, "  ", "int")], "sheet string, row_no bigint, cell_a string, cell_b string")
    contract = schemas.contract_table(cells)
    target = spark.createDataFrame([], "id bigint, name string, nation int, bal double, seg string")
    cat = schemas.schema_catalog(spark, {"d": (None, target)}, full=True)
    got = {r.column_name: r.outcome for r in schemas.contract_type_check(contract, cat).collect()}
    assert got == {"id": "MATCH", "name": "MATCH", "nation": "MATCH", "bal": "MISMATCH", "phone": "MISSING"}
    width = schemas.contract_width_check(contract, cat).collect()[0]
    assert (width.status, width.source_value, width.target_value) == ("PASS", 5, 5)
    assert {r.column_name for r in schemas.contract_coverage_report(contract, cat).collect()} == {"seg"}


# --------------------------------------------------------------------- keyed

def test_keyed_comparison_outcomes(spark):
    cols = "k string, v string, u bigint"
    s = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 1), ("c", "x", 1), ("d", "p", 5),
                               ("d", "q", 5)], cols)
    t = spark.createDataFrame([("a", "y", 7), ("b", "z", 1), ("e", "x", 1), ("c", None, 1), ("d", "p", 5)], cols)
    out = {r.k: (r.outcome, r.changed_columns) for r in
           keyed.keyed_comparison(s, t, ["k"], ["v"], "u").collect()}
    assert out == {"a": ("same", []), "b": ("changed", ["v"]), "c": ("changed", ["v"]),
                   "d": ("ambiguous", []), "e": ("extra", [])}


def test_latest_per_key_tie_rules(spark):
    df = spark.createDataFrame([("a", 2, 1, "z"), ("a", 2, 3, "y"), ("a", 2, 3, None), ("b", 1, 1, "q")],
                               "k string, u bigint, e bigint, v string")
    out = {r.k: r.v for r in keyed.latest_per_key(df, ["k"], [-F.col("u"), -F.col("e")]).collect()}
    assert out == {"a": None, "b": "q"}


def test_rows_of_few_keys_are_found_where_they_lie(spark):
    rows = spark.range(40).select((F.col("id") % 10).alias("k"), F.col("id").alias("v"))
    found = spark.range(3, 30).select(F.col("id").alias("k")).repartition("k")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = keyed.rows_of_keys(rows, found, ["k"])
        assert "BroadcastHashJoin" in got._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.v for r in got.collect()) == [v for v in range(40) if v % 10 >= 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_only_rows_of_repeated_keys_are_counted_per_value(spark, monkeypatch):
    import random
    random.seed(4)
    sides = [[(random.choice([None, *range(30)]), random.choice(["a", "A ", "b", None]), random.choice(["x", "X", None])) for _ in range(40)] for _ in range(2)]
    s, t = (spark.createDataFrame(rows, "k int, u string, v string") for rows in sides)
    split, per_value = [], keyed._repeated_pair_counts
    monkeypatch.setattr(keyed, "_repeated_pair_counts", lambda s, t, *rest: split.append((s.count(), t.count())) or per_value(s, t, *rest))
    got = {tuple(r) for r in keyed.matching_pair_counts(s, t, ["k"], ["u", "v"], lambda c: F.lower(F.trim(c))).collect()}
    pairs = [(a, b) for a in sides[0] for b in sides[1] if a[0] is not None and a[0] == b[0]]
    fold = lambda x: x and x.strip().lower()
    assert got == {(name, sum(a[i] != b[i] and fold(a[i]) == fold(b[i]) for a, b in pairs), sum(fold(a[i]) != fold(b[i]) for a, b in pairs))
                   for i, name in ((1, "u"), (2, "v"))}
    keys = [[r[0] for r in rows] for rows in sides]
    repeated = {k for k in keys[0] if k is not None and k in keys[1] and (keys[0].count(k) > 1 or keys[1].count(k) > 1)}
    assert split == [tuple(sum(k in repeated for k in side) for side in keys)]


def test_candidate_keys_match_brute_force(spark):
    from itertools import combinations

    from parity.operators.keys import candidate_keys
    data = [(i % 3, i // 3, f"x{i % 5}", None if i % 4 else "n", i * 7 % 11) for i in range(12)]
    cols = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame(data, "a int, b int, c string, d string, e int")

    def is_key(idx):
        seen = [tuple(r[i] for i in idx) for r in data]
        return len(set(seen)) == len(seen)
    want = []
    for k in (1, 2, 3):
        for idx in combinations(range(5), k):
            if is_key(idx) and not any(set(w) <= set(idx) for w in want):
                want.append(idx)
    got = sorted(tuple(r.columns) for r in candidate_keys(df).collect())
    assert got == sorted(tuple(sorted(cols[i] for i in w)) for w in want)


def test_candidate_keys_empty_with_repeated_rows(spark):
    from parity.operators.keys import candidate_keys
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "x int, y string")
    assert candidate_keys(df).count() == 0


def test_candidate_keys_that_repeat_rarely_match_brute_force(spark):
    import random
    from itertools import combinations

    from parity.operators.keys import candidate_keys
    rng = random.Random(3)
    data = [(i // 2 if i < 8 else i, rng.choice([None, *range(200)]), rng.randrange(40), i % 2, rng.randrange(3))
            for i in range(300)]
    cols = ["a", "b", "c", "d", "e"]
    want: list[tuple[int, ...]] = []
    for k in (1, 2, 3):
        want += [idx for idx in combinations(range(5), k) if not any(set(w) <= set(idx) for w in want)
                 and len({tuple(r[i] for i in idx) for r in data}) == len(data)]
    df = spark.createDataFrame(data, "a int, b int, c int, d int, e int")
    got = sorted(tuple(r.columns) for r in candidate_keys(df, sample_rows=10).collect())
    assert want and got == sorted(tuple(cols[i] for i in w) for w in want)


def test_candidate_keys_verify_supersets_on_repeating_rows_alone(spark, monkeypatch):
    from parity.operators import keys
    n, seen = 3000, []
    clashes = keys._clashes
    monkeypatch.setattr(keys, "_clashes", lambda per_set: seen.append(per_set.count()) or clashes(per_set))
    # Two rows share an id, and differ in all other columns.
    df = spark.range(n).selectExpr("if(id = 1, 0, id) AS id", *[f"id * {j} % 7 AS x{j}" for j in range(1, 7)])
    got = sorted(r.columns for r in keys.candidate_keys(df, sample_rows=20).collect())
    assert got == [["id", f"x{j}"] for j in range(1, 7)]
    assert sum(seen) < 5 * n


def test_odd_column_names_and_values(spark):
    # Names with dots, spaces and names the checks use internally.
    schema = "`a.b` string, `c d` double, n bigint, side string, m map<string,int>"
    s = spark.createDataFrame([("x", float("nan"), 1, "l", {"k": 1, "j": 2}), ("x", -0.0, 1, None, {"k": 1}),
                               ("y", 1.0, None, "r", None), ("y", 1.0, None, "r", None)], schema)
    t = spark.createDataFrame([("x", float("nan"), 1, "l", {"j": 2, "k": 1}), ("x", 0.0, 1, None, {"k": 1}),
                               ("y", 1.0, None, "r", None)], schema)
    diff = rows.missing_rows(s, t).collect()
    assert len(diff) == 1 and diff[0]["a.b"] == "y" and diff[0]["m"] is None
    assert counts.duplicate_count_check(s, t, "p", keys=["a.b", "side"]).collect()[0].source_value == 1
    r = counts.row_count_check(s, t, "p").collect()[0]
    assert (r.source_value, r.target_value) == (4, 3)
    assert [r.column_name for r in schemas.schema_catalog(spark, {"d": (s, t)}).collect()][:3] == ["a.b", "c d", "n"]


def test_null_positions_are_not_confused(spark):
    s = spark.createDataFrame([("a", None)], "x string, y string")
    t = spark.createDataFrame([(None, "a")], "x string, y string")
    assert rows.bag_difference_size(s, t).collect()[0].n == 1


def test_linkage_recovers_held_out_typos(spark):
    import random

    from parity.operators import linkage
    rng = random.Random(5)
    fields = ["pol", "line", "holder", "agent", "cov", "prem"]
    # Made-up policy lines; the target copy of each held-out line carries a typo in its number.
    base = [(f"{1000 + i:010d}", i % 4 + 1, f"Holder {i % 37}", f"AG{i % 23:05d}", ["A", "B", "C"][i % 3],
             round(rng.uniform(10, 900), 2)) for i in range(400)]
    held = base[:60]
    typo = [(r[0][:-1] + str((int(r[0][-1]) + 1) % 10),) + r[1:] for r in held]
    noise = [(f"9{i:09d}", 9, f"Other {i}", "AG99999", "Z", 1.0) for i in range(20)]
    schema = "pol string, line int, holder string, agent string, cov string, prem double"
    source = spark.createDataFrame(held, schema)
    target = spark.createDataFrame(typo + noise, schema)
    pair_schema = ", ".join(f"{p}_{c}" for p in ("s", "t") for c in schema.split(", "))
    matched = spark.createDataFrame([a + a for a in base[60:]], pair_schema)
    m = linkage.agreement_rates(matched, fields)
    m["pol"] = linkage.KEY_FIELD_AGREEMENT
    u = linkage.chance_agreement(target, fields)
    links = linkage.with_probability(
        linkage.link_records(source, target, fields, ["pol", "line"], m, u, [["line", "agent", "cov"], ["holder"]]),
        prior_odds=60 / (60 * 80))
    got = {(r.s_pol, r.s_line): (r.t_pol, r.match_probability) for r in links.collect()}
    truth = {(h[0], h[1]): t[0] for h, t in zip(held, typo)}
    correct = sum(1 for k, (tp, p) in got.items() if p >= 0.5 and truth[k] == tp)
    wrong = sum(1 for k, (tp, p) in got.items() if p >= 0.5 and truth[k] != tp)
    assert correct >= 0.9 * len(held) and wrong == 0


def test_difference_evidence_equals_preview_of_full_difference(spark):
    s = spark.createDataFrame([("b", 1)] * 30 + [("a", 2)] * 3 + [(None, 3)] + [("c", 4)] * 2, PAIR)
    t = spark.createDataFrame([("b", 1)] * 5 + [("a", 2)], PAIR)
    full = [tuple(r) for r in rows.evidence_sample(rows.missing_rows(s, t), rows=20, width=2).collect()]
    fast = [tuple(r) for r in rows.difference_evidence(s, t, rows=20, width=2).collect()]
    assert fast == full and len(fast) == 20


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3)), min_size=0, max_size=15),
       st.integers(1, 5))
def test_verdicts_ignore_order_and_partitioning(spark, data, parts):
    s = spark.createDataFrame(data, PAIR)
    t = spark.createDataFrame(list(reversed(data)), PAIR).repartition(parts)

    def verdicts(a, b):
        return [tuple(r) for r in counts.row_count_check(a, b, "p").unionByName(
            counts.duplicate_count_check(a, b, "p")).unionByName(rows.table_compare_check(a, b, "p")).collect()]
    assert all(v[2] == "PASS" for v in verdicts(s, t))
    assert verdicts(s, s) == verdicts(s, t)


def test_full_reconcile_gives_five_verdicts(spark):
    from parity.plans.pairs import full_reconcile
    s = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2")], "k string, v string")
    t = spark.createDataFrame([("a", 1), ("c", 3)], "k string, v int")
    got = {r.check_name: (r.status, r.source_value, r.target_value, r.diff_count)
           for r in full_reconcile(s, t, "pair", keys=["k"]).collect()}
    assert got == {"row_count": ("FAIL", 3, 2, 1), "duplicate_count": ("FAIL", 1, 0, 1),
                   "column_count": ("PASS", 2, 2, 0), "schema_equality": ("FAIL", 2, 2, 1),
                   "table_compare": ("FAIL", None, None, 2)}


def test_work_folders_are_unique_and_state_folders_stable(spark):
    from parity.workspace import checkpoint_root, state_dir, work_dir
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
    assert state_dir(spark, "window") == state_dir(spark, "window")
