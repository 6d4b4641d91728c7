"""Suites: a sheet of test cases, each naming a source, a target, an action
and optional SQL, run as one validation job.

* :func:`select_cases` turns the raw sheet into typed cases with a
  disposition (RUN, SKIPPED, ERROR) and a reason.
* :func:`run_suite` applies each runnable case's action to its pair and
  returns the check rows and one verdict per case. Each case is executed
  and materialized on its own, so a case that fails to load or whose SQL
  fails becomes ERROR without stopping later cases. Only verdict rows (a
  few per case) reach the driver; all data work runs as Spark jobs.
* :func:`write_results` stores check rows partitioned by run; rerunning a
  run replaces only that run's partition.
* :func:`resume_suite` finishes a stopped run: cases whose results are
  stored are not run again, and each case's results are stored atomically.
* :func:`validate_suite_sql` checks every case's SQL against its sides'
  schemas without reading data.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.sqlbind import bind_sql, sql_compare_rows
from parity.operators import counts, rows, schemas
from parity.results import ERROR, FAIL, PASS, RESULT_COLUMNS, RESULT_SCHEMA, SKIPPED, union_all, zero_verdict
from parity.sources.files import FORMATS, DatasetLocator
from parity.workspace import read_stored

# The actions a case may name.
ACTIONS = ["RowCount", "ResultCount", "DupCount", "ColCount", "Schema", "SchemaDF", "CompareTable"]

CASE_COLUMNS = ["row_no", "case_name", "action", "source_format", "source_path", "target_format",
                "target_path", "sql", "disposition", "reason"]
VERDICT_SCHEMA = "row_no bigint, case_name string, action string, status string, detail string"
STORED_VERDICT_SCHEMA = "run_id string, " + VERDICT_SCHEMA

_SEVERITY = {PASS: 0, SKIPPED: 1, FAIL: 2, ERROR: 3}


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*$")


def _format_ok(c: Column) -> Column:
    return F.coalesce(F.lower(F.trim(c)).isin(*FORMATS), F.lit(False))


def clean_sql(c: Column) -> Column:
    """SQL text without surrounding white space and one trailing semicolon; blank is NULL."""
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    text = F.regexp_replace(text, r";$", "")
    text = F.regexp_replace(text, r"\s+$", "")
    return F.nullif(text, F.lit(""))


def select_cases(suite: DataFrame) -> DataFrame:
    """Typed cases of the rows whose run flag is exactly ``Y``.

    SKIPPED when a path is missing or a DupCount has no SQL; else ERROR
    when the action is unknown or a needed format is not csv, xml or
    parquet (ignoring case; Schema needs only the target's); else RUN.
    """
    sel = suite.where(F.col("run_flag") == "Y")
    action, sql = F.col("action"), clean_sql(F.col("sql_text"))
    skip = (F.when(_blank(F.col("source_path")), F.lit("source path missing"))
            .when(_blank(F.col("target_path")), F.lit("target path missing"))
            .when((action == "DupCount") & sql.isNull(), F.lit("DupCount needs SQL")))
    error = (F.when(~F.coalesce(action.isin(*ACTIONS), F.lit(False)), F.concat(F.lit("unknown action "), action))
             .when((action != "Schema") & ~_format_ok(F.col("source_format")),
                   F.concat(F.lit("unknown source format "), F.coalesce(F.col("source_format"), F.lit("NULL"))))
             .when(~_format_ok(F.col("target_format")),
                   F.concat(F.lit("unknown target format "), F.coalesce(F.col("target_format"), F.lit("NULL")))))
    disposition = F.when(skip.isNotNull(), SKIPPED).when(error.isNotNull(), ERROR).otherwise("RUN")
    return sel.select(
        F.col("row_no").cast("bigint").alias("row_no"), F.col("testcase_name").alias("case_name"), "action",
        "source_format", "source_path", "target_format", "target_path", sql.alias("sql"),
        disposition.alias("disposition"), F.coalesce(skip, error).alias("reason"))


def check_names(action: str | None, sql: str | None) -> list[str]:
    """The check rows an action produces."""
    return {
        "RowCount": ["sql_count" if sql else "row_count"],
        "ResultCount": ["result_count"],
        "DupCount": ["duplicate_count"],
        "ColCount": ["column_count"],
        "Schema": ["contract_width", "contract_types"],
        "SchemaDF": ["schema_equality"],
        "CompareTable": ["sql_compare" if sql else "table_compare"],
    }.get(action or "", ["case"])


def schema_contract_verdict(spark: SparkSession, case_name: str, target: DataFrame,
                            cells: DataFrame) -> DataFrame:
    """The Schema action: the target's width against the contract's distinct
    names, and every declared column's base type. Without a sheet named after
    the case both rows are ERROR."""
    has_sheet = cells.where(F.col("sheet") == case_name).limit(1).count() > 0
    if not has_sheet:
        detail = f"no contract sheet named {case_name}"
        return spark.createDataFrame(
            [(case_name, n, ERROR, None, None, None, detail) for n in ("contract_width", "contract_types")],
            RESULT_SCHEMA)
    contract = schemas.contract_table(cells.where(F.col("sheet") == case_name))
    catalog = schemas.schema_catalog(spark, {case_name: (None, target)}, full=True)
    width = schemas.contract_width_check(contract, catalog)
    outcomes = schemas.contract_type_check(contract, catalog)
    bad = outcomes.agg(
        F.count_if(F.col("outcome") != "MATCH").alias("n"),
        F.array_join(F.sort_array(F.collect_list(
            F.when(F.col("outcome") != "MATCH", F.concat_ws(":", "column_name", "outcome")))), ", ").alias("d"))
    types = zero_verdict(bad, case_name, "contract_types", F.nullif(F.col("d"), F.lit("")))
    return width.unionByName(types)


def _pair_catalog(spark: SparkSession, name: str, s: DataFrame, t: DataFrame, full: bool = False) -> DataFrame:
    return schemas.schema_catalog(spark, {name: (s, t)}, full)


def case_checks(spark: SparkSession, case, locator, cells: DataFrame | Callable) -> DataFrame:
    """The (lazy) check rows of one runnable case.

    ``cells`` holds the contract sheets of all cases, or is a function that
    reads those of one.
    """
    name, action, sql = case["case_name"], case["action"], case["sql"]
    if action == "Schema":
        target = locator.load(spark, case["target_format"], case["target_path"])
        return schema_contract_verdict(spark, name, target, cells(case) if callable(cells) else cells)
    s = locator.load(spark, case["source_format"], case["source_path"])
    t = locator.load(spark, case["target_format"], case["target_path"])
    if action == "RowCount":
        return counts.sql_count_check(s, t, sql, name) if sql else counts.row_count_check(s, t, name)
    if action == "ResultCount":
        if not sql:
            raise ValueError("ResultCount needs SQL")
        return counts.sql_cardinality_check(s, t, sql, name)
    if action == "DupCount":
        return counts.duplicate_count_check(s, t, name, sql=sql)
    if action == "ColCount":
        return schemas.column_count_check(_pair_catalog(spark, name, s, t))
    if action == "SchemaDF":
        return schemas.schema_equality_check(_pair_catalog(spark, name, s, t, full=True))
    if action == "CompareTable":
        if sql:
            found = counts.row_count(sql_compare_rows(spark, s, t, sql)).select(F.col("v").alias("n"))
            return zero_verdict(found, name, "sql_compare")
        return rows.aligned_compare_check(s, t, name)
    raise ValueError(f"unknown action {action}")


# Preview sizes: count checks show fewer rows than row differences.
COUNT_PREVIEW_ROWS, DIFF_PREVIEW_ROWS, PREVIEW_WIDTH = 10, 20, 5
EVIDENCE_SCHEMA = "case_name string, rank int, row string"


def _preview(df: DataFrame, rows_: int, width: int | None) -> DataFrame:
    cols = df.columns if width is None else df.columns[:width]
    return rows.evidence_sample(df, rows=rows_, columns=cols)


def case_evidence(spark: SparkSession, case, locator, cells: DataFrame, status: str) -> DataFrame | None:
    """A bounded, deterministic preview supporting a runnable case's verdict.

    Row counts show rows of the source on a pass and of the target (under the
    source's names) on a failure; duplicate and result-count checks show the
    query's rows; schema checks show the offending columns; row comparisons
    show the first rows of the difference.
    """
    name, action, sql = case["case_name"], case["action"], case["sql"]
    if action == "Schema":
        target = locator.load(spark, case["target_format"], case["target_path"])
        contract = schemas.contract_table(cells.where(F.col("sheet") == name))
        catalog = schemas.schema_catalog(spark, {name: (None, target)}, full=True)
        bad = schemas.contract_type_check(contract, catalog).where(F.col("outcome") != "MATCH")
        return _preview(bad.drop("dataset"), DIFF_PREVIEW_ROWS, None)
    s = locator.load(spark, case["source_format"], case["source_path"])
    t = locator.load(spark, case["target_format"], case["target_path"])
    if action == "RowCount":
        side = s if status == PASS else t.toDF(*s.columns) if len(t.columns) == len(s.columns) else t
        return _preview(side, COUNT_PREVIEW_ROWS, PREVIEW_WIDTH)
    if action in ("ResultCount", "DupCount"):
        return _preview(bind_sql(spark, sql, table=s), DIFF_PREVIEW_ROWS, None) if sql else None
    if action == "ColCount":
        return _preview(_pair_catalog(spark, name, s, t).drop("dataset"), DIFF_PREVIEW_ROWS, None)
    if action == "SchemaDF":
        return _preview(schemas.column_name_diff(_pair_catalog(spark, name, s, t)).drop("dataset"),
                        DIFF_PREVIEW_ROWS, None)
    if action == "CompareTable":
        if sql:
            return _preview(sql_compare_rows(spark, s, t, sql), DIFF_PREVIEW_ROWS, PREVIEW_WIDTH)
        a, b, _ = rows.align_by_position(s, t)
        return rows.difference_evidence(a, b, rows=DIFF_PREVIEW_ROWS, width=PREVIEW_WIDTH)
    return None


def evidence_rows(spark: SparkSession, case, locator, cells: DataFrame, status: str) -> list[tuple]:
    """Preview rows of one case; a preview that fails is a row that says why."""
    try:
        preview = case_evidence(spark, case, locator, cells, status)
        if preview is None:
            return []
        return _preview_rows(case, preview)
    except Exception as exc:
        return [(case["case_name"], 1, json.dumps({"error": counts.error_detail(exc)}))]


def _preview_rows(case, preview: DataFrame) -> list[tuple]:
    cols = [c for c in preview.columns if c != "rank"]
    as_json = F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]))
    return [(case["case_name"], r[0], r[1]) for r in preview.select("rank", as_json).collect()]


@dataclass
class SuiteRun:
    """Outcome of one suite run: check rows, one verdict per case and, when
    asked for, bounded evidence previews (one JSON text per preview row)."""
    checks: DataFrame
    verdicts: DataFrame
    evidence: DataFrame | None = None


def _run_one(spark: SparkSession, case, locator, cells: DataFrame) -> list[tuple]:
    """Materialize one case's check rows; any failure becomes ERROR rows."""
    names = check_names(case["action"], case["sql"])
    if case["disposition"] != "RUN":
        return [(case["case_name"], n, case["disposition"], None, None, None, case["reason"]) for n in names]
    try:
        out = case_checks(spark, case, locator, cells).select(*RESULT_COLUMNS).collect()
        return [tuple(r) for r in out]
    except Exception as exc:
        detail = counts.error_detail(exc)
        return [(case["case_name"], n, ERROR, None, None, None, detail) for n in names]


def _verdict(case, checks: list[tuple]) -> tuple:
    worst = max(checks, key=lambda r: _SEVERITY.get(r[2], 3))[2] if checks else ERROR
    parts = []
    for r in checks:
        values = "" if r[3] is None and r[4] is None else f" {r[3]} vs {r[4]}"
        diff = "" if r[5] is None else f" diff {r[5]}"
        extra = f" ({r[6]})" if r[6] else ""
        parts.append(f"{r[1]} {r[2]}{values}{diff}{extra}")
    return (case["row_no"], case["case_name"], case["action"], worst, "; ".join(parts))


class SideCache:
    """Loads each ``(format, path)`` once per run and shares the DataFrame.

    Reading a CSV side infers its schema with a scan; cases naming the same
    side reuse one DataFrame instead of inferring again.
    """

    def __init__(self, locator: DatasetLocator):
        self.locator = locator
        self._frames: dict[tuple[str, str], DataFrame] = {}
        self._lock = threading.Lock()

    def load(self, spark: SparkSession, fmt: str | None, name: str | None) -> DataFrame:
        key = ((fmt or "").strip().lower(), name or "")
        with self._lock:
            if key not in self._frames:
                self._frames[key] = self.locator.load(spark, fmt, name)
            return self._frames[key]


# Cases run at the same time; each submits its own Spark jobs.
CONCURRENT_CASES = 4


def run_cases(spark: SparkSession, cases: list, locator: DatasetLocator, cells: DataFrame,
              concurrency: int = CONCURRENT_CASES) -> list[tuple[tuple, list[tuple]]]:
    """Run typed cases, several at a time; returns (verdict, check rows) per case, in order.

    Each case is materialized on its own thread, so a failing case cannot
    fail another, and Spark interleaves the cases' jobs on the cluster.
    """
    sides = locator if isinstance(locator, SideCache) else SideCache(locator)

    def one(case):
        checks = _run_one(spark, case, sides, cells)
        return _verdict(case, checks), checks

    if concurrency <= 1 or len(cases) <= 1:
        return [one(c) for c in cases]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return list(pool.map(one, cases))


def run_suite(spark: SparkSession, suite: DataFrame, locator: DatasetLocator, cells: DataFrame,
              evidence: bool = False) -> SuiteRun:
    """Run every selected case of ``suite`` (raw sheet rows).

    With ``evidence``, each runnable case that passed or failed also gets a
    bounded preview (see :func:`case_evidence`).
    """
    # The suite is control data: one small row per case.
    cases = select_cases(suite).orderBy("row_no").collect()
    sides = locator if isinstance(locator, SideCache) else SideCache(locator)
    done = run_cases(spark, cases, sides, cells)
    checks = [r for _, rows_ in done for r in rows_]
    verdicts = [v for v, _ in done]
    shown = None
    if evidence:
        decided = [(case, verdict[3]) for case, (verdict, _) in zip(cases, done) if verdict[3] in (PASS, FAIL)]
        with ThreadPoolExecutor(max_workers=CONCURRENT_CASES) as pool:
            found = list(pool.map(lambda cv: evidence_rows(spark, cv[0], sides, cells, cv[1]), decided))
        shown = spark.createDataFrame([row for rows_ in found for row in rows_], EVIDENCE_SCHEMA)
    return SuiteRun(spark.createDataFrame(checks, RESULT_SCHEMA), spark.createDataFrame(verdicts, VERDICT_SCHEMA),
                    shown)


def suite_summary(verdicts: DataFrame) -> DataFrame:
    """One row for the whole suite: totals per status and ``ok`` when no case
    failed or errored (skipped cases do not fail a suite; an empty one is ok)."""
    st = F.col("status")
    one = verdicts.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(st == PASS).cast("bigint").alias("passed"),
        F.count_if(st == FAIL).cast("bigint").alias("failed"),
        F.count_if(st == SKIPPED).cast("bigint").alias("skipped"),
        F.count_if(st == ERROR).cast("bigint").alias("errored"))
    return one.withColumn("ok", (F.col("failed") + F.col("errored")) == 0)


def write_results(results: DataFrame, path: str, run_id: str, partition_cols: list[str] | None = None) -> None:
    """Store rows for ``run_id`` in a table partitioned by run.

    Dynamic partition overwrite replaces exactly the partitions written
    (this run's, or finer ones), so rerunning a run replaces its rows and
    leaves every other run untouched.
    """
    parts = ["run_id"] + (partition_cols or [])
    out = results.select(F.lit(run_id).alias("run_id"), *results.columns)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def read_results(spark: SparkSession, path: str, schema: str, run_id: str | None = None) -> DataFrame:
    """Stored rows (of one run, when given); an absent table reads as empty."""
    df = read_stored(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df if run_id is None else df.where(F.col("run_id") == run_id)


def resume_suite(spark: SparkSession, suite: DataFrame, locator: DatasetLocator, cells: DataFrame,
                 path: str, run_id: str) -> DataFrame:
    """Finish run ``run_id`` whose per-case verdicts are stored at ``path``.

    Cases already stored for the run are skipped; the remaining cases run
    several at a time and each is written, as soon as it finishes, as its own
    ``(run_id, row_no)`` partition, so a case is stored whole or not at all
    and a rerun replaces it exactly. Returns the stored verdicts of the run.
    """
    stored = read_results(spark, path, STORED_VERDICT_SCHEMA, run_id)
    # Stored case numbers of one run: bounded by the suite's size.
    done = {r["row_no"] for r in stored.select("row_no").distinct().collect()}
    cases = [c for c in select_cases(suite).orderBy("row_no").collect() if c["row_no"] not in done]
    sides = locator if isinstance(locator, SideCache) else SideCache(locator)
    store = threading.Lock()

    def run_and_store(case) -> None:
        verdict, _ = run_cases(spark, [case], sides, cells, concurrency=1)[0]
        with store:
            write_results(spark.createDataFrame([verdict], VERDICT_SCHEMA), path, run_id, ["row_no"])

    with ThreadPoolExecutor(max_workers=CONCURRENT_CASES) as pool:
        list(pool.map(run_and_store, cases))
    return read_results(spark, path, STORED_VERDICT_SCHEMA, run_id).select(
        "run_id", "row_no", "case_name", "action", "status", "detail")


def _binding_frames(spark: SparkSession, df: DataFrame) -> DataFrame:
    # An empty frame of the side's schema: analysis needs names and types only.
    return spark.createDataFrame([], df.schema)


def validate_suite_sql(spark: SparkSession, suite: DataFrame, locator: DatasetLocator) -> DataFrame:
    """Per runnable case with SQL: whether it parses as one query and resolves
    on every binding of its sides (``table`` each side in turn; for
    CompareTable ``table1`` the source and ``table`` the target)."""
    out = []
    for case in select_cases(suite).orderBy("row_no").collect():
        if case["disposition"] != "RUN" or case["sql"] is None:
            continue
        problem = None
        try:
            s = _binding_frames(spark, locator.load(spark, case["source_format"], case["source_path"]))
            t = _binding_frames(spark, locator.load(spark, case["target_format"], case["target_path"]))
            if case["action"] == "CompareTable":
                bind_sql(spark, case["sql"], table1=s, table=t)
            else:
                bind_sql(spark, case["sql"], table=s)
                bind_sql(spark, case["sql"], table=t)
        except Exception as exc:
            problem = counts.error_detail(exc)
        out.append((case["row_no"], case["case_name"], problem is None, problem))
    return spark.createDataFrame(out, "row_no bigint, case_name string, valid boolean, problem string")


def contract_targets(spark: SparkSession, suite: DataFrame, locator: DatasetLocator) -> dict[str, DataFrame]:
    """Target of every runnable Schema case, keyed by case (and sheet) name."""
    cases = select_cases(suite).where((F.col("action") == "Schema") & (F.col("disposition") == "RUN"))
    return {c["case_name"]: locator.load(spark, c["target_format"], c["target_path"])
            for c in cases.orderBy("row_no").collect()}


def contract_checks(spark: SparkSession, suite: DataFrame, locator: DatasetLocator, cells: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """Contract rows and the catalog of the Schema cases' targets."""
    targets = contract_targets(spark, suite, locator)
    catalog = schemas.schema_catalog(spark, {n: (None, df) for n, df in targets.items()}, full=True)
    return schemas.contract_table(cells), catalog


def contract_width_verdicts(spark: SparkSession, suite: DataFrame, locator: DatasetLocator,
                            cells: DataFrame) -> DataFrame:
    """``contract_width`` row of every runnable Schema case; ERROR without a sheet."""
    frames = []
    for name, target in contract_targets(spark, suite, locator).items():
        frames.append(schema_contract_verdict(spark, name, target, cells)
                      .where(F.col("check_name") == "contract_width"))
    return union_all(frames) if frames else spark.createDataFrame([], RESULT_SCHEMA)


def schema_contract_verdicts(spark: SparkSession, suite: DataFrame, locator: DatasetLocator,
                             cells: DataFrame) -> DataFrame:
    """Both Schema rows of every runnable Schema case."""
    frames = [schema_contract_verdict(spark, name, target, cells)
              for name, target in contract_targets(spark, suite, locator).items()]
    return union_all(frames) if frames else spark.createDataFrame([], RESULT_SCHEMA)


# Header texts accepted for each suite column, in either naming style.
SUITE_HEADERS = {
    "testcase_name": ["testcase_name", "TestcaseName"],
    "action": ["action", "Action"],
    "source_format": ["source_format", "SourceFormat"],
    "source_path": ["source_path", "SourceFilePath"],
    "target_format": ["target_format", "TargetFormat"],
    "target_path": ["target_path", "TargetFilePath"],
    "sql_text": ["sql_text", "SQL"],
}


def suite_from_sheet_rows(sheet_rows: DataFrame, sheet: str = "Sheet1") -> DataFrame:
    """The suite table from workbook rows (see ``sources.workbooks``).

    The run flag is the first cell of each row whatever its header; other
    fields are found by header text. Row 1 is the header.
    """
    rows_ = sheet_rows.where((F.col("sheet") == sheet) & (F.col("row_no") > 1))
    fields = [F.coalesce(*[F.col("record")[h] for h in heads]).alias(name) for name, heads in SUITE_HEADERS.items()]
    return rows_.select(F.col("row_no").cast("bigint").alias("row_no"),
                        F.get(F.col("cells"), 0).alias("run_flag"), *fields)


def contract_cells_from_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Contract cells from workbook rows: column A is the name, column B the type."""
    return sheet_rows.select("sheet", F.col("row_no").cast("bigint").alias("row_no"),
                             F.get(F.col("cells"), 0).alias("cell_a"), F.get(F.col("cells"), 1).alias("cell_b"))
