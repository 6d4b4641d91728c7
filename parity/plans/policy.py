"""Reconciliation jobs for the policy load: ``policy_src`` against ``policy_tgt``.

The source is the legacy extract, all text; the target is the typed table
of the new system. Jobs take ``(spark, tables_dir)`` and return a DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.hashing import row_hashes
from parity.functions.text import (clean_text, fold_text, group_label, micros_between, nfc,
                                   parse_amount, parse_us_date)
from parity.operators import keyed, linkage, profiles
from parity.operators.groups import group_count_reconcile as _group_counts
from parity.operators.groups import measure_reconcile
from parity.operators.groups import rollup_measure_reconcile as _rollup
from parity.operators.keys import candidate_keys
from parity.operators.mapping import column_mapping
from parity.operators.quarantine import quarantine
from parity.operators.rows import (SURPLUS, align_by_position, difference_evidence, missing_rows, replicate,
                                   signed_counts)
from parity.operators.sampling import sampled_mismatch_rate as estimate_mismatch_rate
from parity.operators.schemas import contract_table
from parity.plans import survey
from parity.plans.pairs import full_reconcile
from parity.plans.tables import checkpoint_root, read_table, work_dir
from parity.streaming.reconcile import current_state as state_of
from parity.streaming.reconcile import upsert_batch
from parity.workspace import read_stored, state_dir, stored

SOURCE, TARGET = "policy_src", "policy_tgt"

# Columns compared after normalization, in table order.
NORMALIZED_COLUMNS = ["pol_number", "line_no", "line_of_business", "coverage_code", "holder_name", "state",
                      "premium", "effective_date", "status", "agent_code", "updated_at", "remarks"]
# Columns compared per key (all normalized columns but the key and the version).
COMPARED_COLUMNS = ["line_of_business", "coverage_code", "holder_name", "state", "premium",
                    "effective_date", "status", "agent_code", "remarks"]
KEY = ["pol_number", "line_no"]


def load(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The policy source and target tables as stored."""
    return read_table(spark, tables_dir, SOURCE), read_table(spark, tables_dir, TARGET)


def normalized_columns(is_source: bool) -> list[Column]:
    """The compared columns of a side in comparable form.

    Strings are trimmed and in NFC; the line of business is also lower-cased
    with blank as NULL. The source's premium and effective date are parsed
    from text (unparseable values become NULL).
    """
    premium = parse_amount("premium") if is_source else F.col("premium").cast("decimal(12,2)")
    effective = parse_us_date("effective_date") if is_source else F.col("effective_date").cast("date")
    return [
        clean_text("pol_number").alias("pol_number"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.nullif(F.lower(clean_text("line_of_business")), F.lit("")).alias("line_of_business"),
        clean_text("coverage_code").alias("coverage_code"),
        clean_text("holder_name").alias("holder_name"),
        clean_text("state").alias("state"),
        premium.alias("premium"),
        effective.alias("effective_date"),
        clean_text("status").alias("status"),
        clean_text("agent_code").alias("agent_code"),
        F.col("updated_at"),
        clean_text("remarks").alias("remarks"),
    ]


def normalize(df: DataFrame, is_source: bool) -> DataFrame:
    """Project a side to the columns of :func:`normalized_columns`."""
    return df.select(*normalized_columns(is_source))


def normalized_pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both policy sides in comparable form (see :func:`normalize`)."""
    s, t = load(spark, tables_dir)
    return normalize(s, True), normalize(t, False)


def trimmed_key(c: str = "pol_number") -> Column:
    """The policy number without surrounding spaces, as keys compare it."""
    return F.trim(F.col(c))


# ------------------------------------------------------------------ counts

def group_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per line of business (trimmed, lower-cased, blank as NULL) on each side."""
    s, t = load(spark, tables_dir)
    lob = group_label("line_of_business")
    return _group_counts(s, t, {"lob": (lob, lob)}).select("lob", "source_rows", "target_rows", "diff", "status")


def daily_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per calendar day of ``updated_at`` on each side."""
    s, t = load(spark, tables_dir)
    day = F.to_date("updated_at")
    return _group_counts(s, t, {"day": (day, day)}).select("day", "source_rows", "target_rows", "diff", "status")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy line keys ``(pol_number, line_no)`` as stored with two or more rows, per side."""
    s, t = load(spark, tables_dir)

    def dups(df: DataFrame, side: str) -> DataFrame:
        return (df.groupBy(F.col("pol_number"), F.col("line_no").cast("bigint").alias("line_no"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("n")).where(F.col("n") >= 2)
                .select(F.lit(side).alias("side"), "pol_number", "line_no", "n"))
    return dups(s, "source").unionByName(dups(t, "target"))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows repeated in full (NULL equal to NULL, exact text) with their copies."""
    s = read_table(spark, tables_dir, SOURCE)
    return (s.groupBy(*[F.col(c) for c in s.columns]).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
            .where(F.col("copies") >= 2))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys ``(trim(pol_number), line_no)`` with more than one row on either side."""
    s, t = load(spark, tables_dir)
    s = s.where(F.col("pol_number").isNotNull())
    t = t.where(F.col("pol_number").isNotNull())
    keys = {"pol_number": (trimmed_key(), trimmed_key()),
            "line_no": (F.col("line_no").cast("bigint"), F.col("line_no").cast("bigint"))}
    return keyed.duplicate_key_report(s, t, keys).select(
        "pol_number", "line_no", "source_rows", "target_rows", "source_distinct", "target_distinct")


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten policy numbers with most rows on each side and their share of the side."""
    s, t = load(spark, tables_dir)

    def top(df: DataFrame, side: str) -> DataFrame:
        return profiles.top_keys(df, trimmed_key(), 10).select(
            F.lit(side).alias("side"), "rank", F.col("key").alias("pol_number"), "rows", "share")
    return top(s, "source").unionByName(top(t, "target"))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of ``updated_at``: rows, rows extracted more than 24 hours after
    their last change, and the greatest lag in hours."""
    s = read_table(spark, tables_dir, SOURCE)
    lag = micros_between("updated_at", "extracted_at")
    return s.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(lag > 24 * 3600 * 1_000_000).cast("bigint").alias("late_rows"),
        (F.max(lag) / 3.6e9).cast("double").alias("max_lag_hours"))


def load_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of ``loaded_at``: how long loads trail extracts.

    Pairs are target rows with source rows of equal trimmed policy number,
    line and ``updated_at``; repeats multiply pairs. Both sides are first
    folded to counts per (key, version, timestamp), so pairs are counted by
    products instead of being materialized.
    """
    s, t = load(spark, tables_dir)
    k = [trimmed_key().alias("p"), F.col("line_no").cast("bigint").alias("l"), F.col("updated_at").alias("u")]
    sa = s.where(F.col("pol_number").isNotNull()).groupBy(*k, F.col("extracted_at")) \
        .agg(F.count(F.lit(1)).alias("cs"))
    ta = t.where(F.col("pol_number").isNotNull()).groupBy(*k, F.col("loaded_at")) \
        .agg(F.count(F.lit(1)).alias("ct"))
    j = sa.join(ta, ["p", "l", "u"], "inner")
    lag = micros_between("extracted_at", "loaded_at") / 6e7
    w = F.col("cs") * F.col("ct")
    return j.groupBy(F.to_date("loaded_at").alias("day")).agg(
        F.sum(w).cast("bigint").alias("pairs"),
        (F.sum(lag * w) / F.sum(w)).cast("double").alias("avg_lag_minutes"),
        F.max(lag).cast("double").alias("max_lag_minutes"),
        F.sum(F.when(lag > 360, w).otherwise(0)).cast("bigint").alias("over_6h"))


# ---------------------------------------------------------------- measures

def _premium_pair() -> tuple[Column, Column]:
    return parse_amount("premium"), F.col("premium").cast("decimal(12,2)")


def measure_sum_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total premium per line of business on each side, to the cent."""
    s, t = load(spark, tables_dir)
    lob = group_label("line_of_business")
    return measure_reconcile(s, t, {"lob": (lob, lob)}, _premium_pair()).select(
        "lob", "source_total", "target_total", "source_valued", "target_valued", "diff", "status")


def rollup_measure_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium control totals by state and line of business, with state
    subtotals (level ``state``) and a grand total (level ``all``)."""
    s, t = load(spark, tables_dir)
    lob = group_label("line_of_business")
    state = F.col("state")
    return _rollup(s, t, ("state", (state, state)), ("lob", (lob, lob)), _premium_pair())


# ------------------------------------------------------------ keyed diffs

def keyed_comparison(spark: SparkSession, tables_dir: str, start: datetime | None = None,
                     end: datetime | None = None) -> DataFrame:
    """Per key of the normalized pair: outcome, changed columns and both
    sides' latest rows. With ``start``/``end`` only rows whose ``updated_at``
    lies in ``[start, end)`` take part (an incremental run)."""
    s, t = load(spark, tables_dir)
    if start is not None:
        # On the stored columns, so the scan skips other rows; without a zone, so the session's doesn't move the window.
        first, last = (F.lit(bound.isoformat(" ")).cast("timestamp_ntz") for bound in (start, end))
        s, t = (side.where((F.col("updated_at") >= first) & (F.col("updated_at") < last)) for side in (s, t))
    s, t = normalize(s, True), normalize(t, False)
    s = s.where(F.col("pol_number").isNotNull())
    return keyed.keyed_comparison(s, t, KEY, COMPARED_COLUMNS, "updated_at")


def keyed_row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every policy line key classified as missing, extra, changed, same or
    ambiguous, with the sorted names of changed columns."""
    return keyed_comparison(spark, tables_dir).select(*KEY, "outcome", "changed_columns")


def latest_version_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys per outcome of the keyed comparison; all five outcomes appear."""
    return keyed.outcome_counts(keyed_comparison(spark, tables_dir))


def changed_column_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per compared column: matched keys changed in it, and their share."""
    return keyed.changed_column_counts(keyed_comparison(spark, tables_dir), COMPARED_COLUMNS)


# Premium drift classes, from the smallest difference to the largest.
DRIFT_BUCKETS = ["equal", "cent", "unit", "large", "null_source", "null_target"]


def premium_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium differences of matched keys bucketed by size."""
    cmp = keyed_comparison(spark, tables_dir).where(F.col("outcome").isin("changed", "same"))
    sp, tp = F.col("s_row.premium"), F.col("t_row.premium")
    delta = (tp - sp).cast("decimal(22,2)")
    bucket = (F.when(sp.isNull() & tp.isNull(), "equal")
              .when(sp.isNull(), "null_source")
              .when(tp.isNull(), "null_target")
              .when(delta == 0, "equal")
              .when(F.abs(delta) <= F.lit(0.01), "cent")
              .when(F.abs(delta) <= F.lit(1.00), "unit")
              .otherwise("large"))
    by = cmp.select(bucket.alias("bucket"), delta.alias("delta")).groupBy("bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.coalesce(F.sum("delta"), F.lit(0)).cast("decimal(22,2)").alias("total_delta"))
    names = spark.createDataFrame([(b,) for b in DRIFT_BUCKETS], "bucket string")
    return F.broadcast(names).join(by, "bucket", "left").select(
        "bucket", F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        F.coalesce("total_delta", F.lit(0)).cast("decimal(22,2)").alias("total_delta"))


def status_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched keys counted by (source status, target status)."""
    cmp = keyed_comparison(spark, tables_dir).where(F.col("outcome").isin("changed", "same"))
    return cmp.groupBy(F.col("s_row.status").alias("source_status"), F.col("t_row.status").alias("target_status")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("keys"))


# The window of one nightly incremental run.
INCREMENTAL_WINDOW = (datetime(2026, 6, 1), datetime(2026, 7, 1))


def incremental_window_reconcile(spark: SparkSession, tables_dir: str,
                                 window: tuple[datetime, datetime] = INCREMENTAL_WINDOW,
                                 state_path: str | None = None) -> DataFrame:
    """Keys per outcome among policy lines changed within ``window``.

    Once the comparison is done, its window is appended to ``state_path`` (by
    default a stable folder under the checkpoint directory), so that
    :func:`reconcile_since_last` starts where this run ended; a run that fails
    leaves no mark.
    """
    start, end = window
    checkpoint_root(spark)
    counts = keyed.outcome_counts(keyed_comparison(spark, tables_dir, start, end)).checkpoint()
    state_path = state_path or state_dir(spark, "incremental-window")
    mark = spark.createDataFrame([(start, end)], "window_start timestamp_ntz, window_end timestamp_ntz")
    mark.withColumn("reconciled_at", F.current_timestamp()).write.mode("append").parquet(state_path)
    return counts


def next_window_start(spark: SparkSession, state_path: str) -> datetime | None:
    """End of the last reconciled window stored at ``state_path`` (None if none)."""
    marks = read_stored(spark, state_path, "window_end timestamp_ntz")
    return None if marks is None else marks.agg(F.max("window_end")).collect()[0][0]


def reconcile_since_last(spark: SparkSession, tables_dir: str, end: datetime, state_path: str,
                         first_start: datetime = datetime(1970, 1, 1)) -> DataFrame:
    """Reconcile the lines changed since the last reconciled window, up to ``end`` (from ``first_start`` on the first run)."""
    start = next_window_start(spark, state_path) or first_start
    return incremental_window_reconcile(spark, tables_dir, (start, end), state_path)


# --------------------------------------------------------- row differences

def normalized_row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized source minus normalized target as bags: real content differences."""
    s, t = normalized_pair(spark, tables_dir)
    return missing_rows(s, t)


# Columns scored for similarity when pairing a missing row with a surplus row.
SIMILARITY_COLUMNS = ["line_of_business", "coverage_code", "holder_name", "state", "premium",
                      "effective_date", "status", "agent_code", "updated_at", "remarks"]


def near_match_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each missing source line with its most similar surplus target line of the same key.

    Both difference sets are folded to distinct rows with multiplicities
    before the key join, so repeated rows are scored once; the best
    candidate is chosen by a ``min`` over (negated similarity, differing
    columns) and each missing copy gets its row back by replication.
    """
    s, t = normalized_pair(spark, tables_dir)
    cols = NORMALIZED_COLUMNS
    # One signed aggregate gives both directions: missing rows (surplus > 0,
    # with their copies) and the distinct surplus target rows (surplus < 0).
    counts = signed_counts(s, t)
    m = counts.where(F.col(SURPLUS) > 0).select(*cols, F.col(SURPLUS).alias("copies"))
    c = counts.where(F.col(SURPLUS) < 0).select(*cols)
    m_al = m.select(*[F.col(x).alias("m_" + x) for x in cols], "copies")
    c_al = c.select(*[F.col(x).alias("c_" + x) for x in cols])
    j = m_al.join(c_al, (F.col("m_pol_number") == F.col("c_pol_number")) & (F.col("m_line_no") == F.col("c_line_no")))
    eq = {x: F.col("m_" + x).eqNullSafe(F.col("c_" + x)) for x in SIMILARITY_COLUMNS}
    sim = sum((F.when(e, 1).otherwise(0) for e in eq.values()), F.lit(0))
    differing = F.array_compact(F.array(*[F.when(~eq[x], F.lit(x)) for x in sorted(SIMILARITY_COLUMNS)]))
    scored = j.select(*[F.col("m_" + x) for x in cols], "copies",
                      F.struct((-sim).alias("neg"), differing.alias("d")).alias("score"))
    best = scored.groupBy(*[F.col("m_" + x) for x in cols], "copies").agg(F.min("score").alias("b"))
    out = best.select(F.col("m_pol_number").alias("pol_number"), F.col("m_line_no").alias("line_no"),
                      (-F.col("b.neg")).cast("int").alias("best_similarity"),
                      F.col("b.d").alias("differing_columns"), "copies")
    return replicate(out, "copies")


def unicode_only_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose holder names differ only by Unicode normalization form.

    Per key, pairs of a source and a target row are counted from per-value
    counts joined on the NFC form, never materialized row by row.
    """
    s, t = load(spark, tables_dir)
    k = [trimmed_key().alias("pol_number"), F.col("line_no").cast("bigint").alias("line_no")]

    def agg(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("pol_number").isNotNull() & F.col("holder_name").isNotNull())
                .groupBy(*k, F.col("holder_name").alias(name + "_raw"), nfc("holder_name").alias("nfc"))
                .agg(F.count(F.lit(1)).alias(name + "_n")))
    j = agg(s, "s").join(agg(t, "t"), ["pol_number", "line_no", "nfc"])
    j = j.where(F.col("s_raw") != F.col("t_raw"))
    return j.groupBy("pol_number", "line_no").agg(F.sum(F.col("s_n") * F.col("t_n")).cast("bigint").alias("pairs"))


# Text columns stored as string on both sides, the key excluded.
TEXT_COLUMNS = ["line_of_business", "coverage_code", "holder_name", "state", "status", "agent_code", "remarks"]


def cosmetic_diff_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text column: pairs of equal-key rows whose values differ only in
    case, surrounding white space or Unicode form, and those that really differ."""
    s, t = load(spark, tables_dir)
    k = [trimmed_key().alias("pol_number"), F.col("line_no").cast("bigint").alias("line_no")]
    s = s.where(F.col("pol_number").isNotNull()).select(*k, *TEXT_COLUMNS)
    t = t.where(F.col("pol_number").isNotNull()).select(*k, *TEXT_COLUMNS)
    return keyed.matching_pair_counts(s, t, KEY, TEXT_COLUMNS, fold_text)


# ----------------------------------------------------------- current state

def latest_version_order() -> list[Column]:
    """Sort order picking a key's current row: newest change, newest extract,
    then the other columns ascending with NULLs first."""
    # (epoch - time) is an interval ordering newest first, free of time zones.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return [epoch - F.col("updated_at"), epoch - F.col("extracted_at")]


def latest_version_per_key(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                           batch_id: int | None = None) -> DataFrame:
    """The current row of each source policy line (trimmed number, line).

    The extract is upserted by key into the current-state table at
    ``table_path`` (a fresh folder by default) and the table's current state
    is returned. Earlier extracts in the table are kept; repeating a
    ``batch_id`` replaces that extract only.
    """
    s = read_table(spark, tables_dir, SOURCE)
    table_path = table_path or work_dir(spark, "current-state")
    upsert_batch(s, current_state, table_path, batch_id)
    return state_of(spark, table_path, current_state)


def current_state(s: DataFrame) -> DataFrame:
    """Reduce source rows to one current row per ``(trim(pol_number), line_no)``.

    Ties on change time go to the newest extract, then to the row whose
    remaining columns sort first (NULLs first); identical rows give one.
    """
    s = s.where(F.col("pol_number").isNotNull()).withColumn("pol_number", trimmed_key())
    return keyed.latest_per_key(s, KEY, latest_version_order())


# ------------------------------------------------------------- profiles

def text_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lengths of the long text columns on both sides, catching truncation."""
    s, t = load(spark, tables_dir)
    cols = ["remarks", "holder_name"]
    return profiles.text_length_profile(s, "source", cols).unionByName(profiles.text_length_profile(t, "target", cols))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct count, minimum and maximum of every column on both sides."""
    s, t = load(spark, tables_dir)
    return profiles.column_profile(s, "source").unionByName(profiles.column_profile(t, "target"))


def approx_distinct_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of identifying columns on both sides."""
    s, t = load(spark, tables_dir)
    cols = {"pol_number": trimmed_key(), "holder_name": F.col("holder_name"),
            "agent_code": F.col("agent_code"), "coverage_code": F.col("coverage_code")}
    # A 2% standard error keeps each estimate within 5% with about 99% probability.
    a = profiles.approx_distinct(s, cols, rsd=0.02).withColumnRenamed("v", "source_distinct")
    b = profiles.approx_distinct(t, cols, rsd=0.02).withColumnRenamed("v", "target_distinct")
    return a.join(b, "column_name")


# Quantiles compared between the premium distributions of both sides.
PREMIUM_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_premium_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate premium quantiles per side (source parsed, target as stored)."""
    s, t = load(spark, tables_dir)
    sp, tp = _premium_pair()
    a = profiles.approx_quantiles(s, sp, PREMIUM_QUANTILES).select(F.lit("source").alias("side"), "q", "premium")
    b = profiles.approx_quantiles(t, tp, PREMIUM_QUANTILES).select(F.lit("target").alias("side"), "q", "premium")
    return a.unionByName(b)


def evidence_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 rows (by the first five columns) of source minus target,
    compared by position with types aligned."""
    s, t = load(spark, tables_dir)
    s, t, _ = align_by_position(s, t)
    return difference_evidence(s, t, rows=20, width=5)


def policy_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reconciliation of the policy load, as five verdict rows."""
    s, t = load(spark, tables_dir)
    return full_reconcile(s, t, "policy", keys=["pol_number", "line_no"])


# ---------------------------------------------------- validation and sampling

# Contract sheet declaring the target's column types.
TARGET_CONTRACT_SHEET = "TC08_policy_tgt_contract"


def contract_cast_quarantine(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Source lines whose text cannot take the target's declared types.

    Passed rows and quarantined rows are written in one pass to
    ``out_path`` (by ``verdict``); the quarantined rows are returned.
    """
    cells = read_table(spark, tables_dir, "contract_cells").where(F.col("sheet") == TARGET_CONTRACT_SHEET)
    # A contract sheet is control data: one short row per declared column.
    rows = [(r["column_name"], r["declared_type"], r["base_type"])
            for r in contract_table(cells).collect()]
    out_path = out_path or work_dir(spark, "quarantine")
    bad = quarantine(read_table(spark, tables_dir, SOURCE), rows, out_path)
    return bad.select("pol_number", "line_no", "bad_columns")


def sampled_mismatch_rate(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """Share of normalized source lines with no equal target line, estimated from a sample."""
    s, t = normalized_pair(spark, tables_dir)
    return estimate_mismatch_rate(s, t, seed=seed)


def bucket_fingerprint_diff(spark: SparkSession, tables_dir: str, buckets: int = 1024) -> DataFrame:
    """Key buckets (``line_no mod 1024``) whose normalized rows differ between sides.

    Each side is folded to (count, two 64-bit hash sums) per bucket in one
    aggregation; only buckets, never rows, are compared.
    """
    s, t = normalized_pair(spark, tables_dir)
    h1, h2 = row_hashes(NORMALIZED_COLUMNS)
    bucket = F.pmod(F.col("line_no"), F.lit(buckets)).cast("int")

    def tagged(df: DataFrame, is_src: bool) -> DataFrame:
        return df.select(bucket.alias("bucket"), h1.cast("decimal(20,0)").alias("h1"),
                         h2.cast("decimal(20,0)").alias("h2"), F.lit(is_src).alias("src"))
    both = tagged(s, True).unionByName(tagged(t, False))
    src = F.col("src")
    by = both.groupBy("bucket").agg(
        F.count_if(src).cast("bigint").alias("source_rows"), F.count_if(~src).cast("bigint").alias("target_rows"),
        F.sum(F.when(src, F.col("h1"))).alias("s1"), F.sum(F.when(~src, F.col("h1"))).alias("t1"),
        F.sum(F.when(src, F.col("h2"))).alias("s2"), F.sum(F.when(~src, F.col("h2"))).alias("t2"))
    counts_differ = F.col("source_rows") != F.col("target_rows")
    content_differs = ~F.col("s1").eqNullSafe(F.col("t1")) | ~F.col("s2").eqNullSafe(F.col("t2"))
    return by.where(counts_differ | content_differs).select(
        "bucket", "source_rows", "target_rows",
        F.when(counts_differ, "count").otherwise("content").alias("reason"))


def candidate_key_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal column sets (up to three columns) identifying policy_tgt rows."""
    return candidate_keys(read_table(spark, tables_dir, TARGET), max_size=3)


def column_mapping_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed source-to-target column correspondences of both pairs, from values."""
    ps, pt = load(spark, tables_dir)
    ss, st = survey.load(spark, tables_dir)
    return column_mapping(spark, ps, pt, "policy").unionByName(column_mapping(spark, ss, st, "survey"))


def _change_kind(name: str) -> Column:
    s, t = F.col("s_row")[name], F.col("t_row")[name]
    if name == "premium":
        d = F.abs(t - s)
        kind = (F.when(s.isNull(), "set").when(t.isNull(), "cleared").when(d <= F.lit(0.01), "cent")
                .when(d <= F.lit(1.00), "unit").otherwise("large"))
    elif name == "status":
        kind = F.concat(F.coalesce(s, F.lit("NULL")), F.lit("->"), F.coalesce(t, F.lit("NULL")))
    else:
        kind = (F.when(s.isNull(), "set").when(t.isNull(), "cleared")
                .when(F.lower(s.cast("string")) == F.lower(t.cast("string")), "case").otherwise("value"))
    return F.when(~s.eqNullSafe(t), F.concat(F.lit(name + ":"), kind))


def mismatch_cause_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed policy lines grouped by their pattern of differing columns and
    kinds of change (for example ``premium:cent`` or ``status:Active->Lapsed``)."""
    changed = keyed_comparison(spark, tables_dir).where(F.col("outcome") == "changed")
    cause = F.array_compact(F.array(*[_change_kind(c) for c in sorted(COMPARED_COLUMNS)]))
    tagged = changed.select("pol_number", "line_no", "changed_columns", cause.alias("parts"))
    by = tagged.groupBy(F.array_join("parts", ", ").alias("cause")).agg(
        F.first("changed_columns").alias("changed_columns"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.min(F.struct("pol_number", "line_no")).alias("example"))
    # Causes come from a fixed vocabulary of change kinds per column, so the
    # cause table is small and the total is spread over it without a join.
    by = keyed.attach_scalar(by, changed.agg(F.count(F.lit(1)).alias("__total")), "__total")
    return by.select("cause", "changed_columns", "keys", (F.col("keys") / F.col("__total")).alias("share"),
                     F.col("example.pol_number").alias("example_pol_number"),
                     F.col("example.line_no").alias("example_line_no"))


def policy_surplus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized target lines the source lacks, as bags: extra and double-loaded
    lines (the reverse of :func:`normalized_row_diff`)."""
    s, t = normalized_pair(spark, tables_dir)
    return missing_rows(t, s)


# Fields compared when linking unmatched lines, and the blocking passes that
# propose candidates (each an equi-join on these fields).
# The time of the last change keeps blocks small however many lines a policy or agent has.
LINK_FIELDS = KEY + COMPARED_COLUMNS + ["updated_at"]
LINK_BLOCKS = [["line_no", "agent_code", "updated_at"],
               ["coverage_code", "premium", "updated_at"],
               ["line_no", "holder_name", "effective_date", "coverage_code"]]


def record_match_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link source lines the key left unmatched to target lines despite typos
    and format drift, with a Fellegi-Sunter model learned from the lines the
    key did match.

    One row per distinct unmatched source line that has a candidate:
    its key, the best target key, the match weight and probability, the
    fields that disagree, whether the pair is linked (probability >= 0.5),
    and how many source rows carry that line.
    """
    every_s, t = normalized_pair(spark, tables_dir)
    s = every_s.where(F.col("pol_number").isNotNull())
    # The comparison and the unmatched lines each feed several actions: they are stored once, without what no action needs.
    path = work_dir(spark, "matches")
    cmp = stored(keyed.keyed_comparison(s, t, KEY, COMPARED_COLUMNS, "updated_at").select(*KEY, "outcome", "changed_columns"), f"{path}/outcomes")
    # A matched line agrees in a field unless the field changed.
    matched = cmp.where(F.col("outcome").isin("changed", "same")).select(
        *[F.lit(False).alias("s_" + c) for c in COMPARED_COLUMNS],
        *[F.array_contains("changed_columns", c).alias("t_" + c) for c in COMPARED_COLUMNS])
    m = linkage.agreement_rates(matched, COMPARED_COLUMNS)
    m.update({k: linkage.KEY_FIELD_AGREEMENT for k in [*KEY, "updated_at"]})
    u = linkage.chance_agreement(t, LINK_FIELDS)
    s_only = stored(keyed.rows_of_keys(s, cmp.where(F.col("outcome") == "missing"), KEY).union(every_s.where(F.col("pol_number").isNull())), f"{path}/source")
    t_only = stored(keyed.rows_of_keys(t, cmp.where(F.col("outcome") == "extra"), KEY), f"{path}/target")
    ns, nt = s_only.select(*KEY).distinct().count(), t_only.select(*KEY).distinct().count()
    prior_odds = min(ns, nt) / max(ns * nt - min(ns, nt), 1)
    links = linkage.with_probability(linkage.link_records(s_only, t_only, LINK_FIELDS, KEY, m, u, LINK_BLOCKS),
                                     prior_odds)
    return links.select(
        F.col("s_pol_number").alias("source_pol_number"), F.col("s_line_no").alias("source_line_no"),
        F.col("t_pol_number").alias("target_pol_number"), F.col("t_line_no").alias("target_line_no"),
        F.col("match_weight").cast("double").alias("match_weight"),
        F.col("match_probability").cast("double").alias("match_probability"),
        F.col("disagreeing").alias("disagreeing_fields"),
        (F.col("match_probability") >= 0.5).alias("linked"),
        F.col("copies").cast("bigint").alias("source_rows"))


def keyed_value_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every changed policy line, the normalized source and target values
    of each changed column (as text), so a reviewer sees what changed."""
    changed = keyed_comparison(spark, tables_dir).where(F.col("outcome") == "changed")
    exploded = changed.select(*KEY, "s_row", "t_row", F.explode("changed_columns").alias("column_name"))
    name = F.col("column_name")
    value = {side: F.coalesce(*[F.when(name == c, F.col(f"{side}_row")[c].cast("string")) for c in COMPARED_COLUMNS])
             for side in ("s", "t")}
    return exploded.select(*KEY, name.alias("column_name"), value["s"].alias("source_value"),
                           value["t"].alias("target_value"))
