"""Reference SQL for the reconciliation jobs, in DuckDB's dialect.

Each constant states, over the tables registered as views under their own
names, what the job of the same name returns. The tests run both and
compare; the SQL is a specification written independently of the Spark
plans (plain joins, ``EXCEPT ALL`` and window functions).
"""

# Policy sides normalized for comparison: trimmed NFC text, lower-cased line
# of business with blank as NULL, source premium and date parsed from text.
_NORMALIZED = r"""
ns AS (
  SELECT nfc_normalize(trim(pol_number)) AS pol_number, CAST(line_no AS BIGINT) AS line_no,
         nullif(lower(nfc_normalize(trim(line_of_business))), '') AS line_of_business,
         nfc_normalize(trim(coverage_code)) AS coverage_code, nfc_normalize(trim(holder_name)) AS holder_name,
         nfc_normalize(trim(state)) AS state,
         CASE WHEN regexp_full_match(trim(replace(premium, ',', '')), '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?')
              THEN CAST(trim(replace(premium, ',', '')) AS DECIMAL(12,2)) END AS premium,
         CASE WHEN regexp_full_match(effective_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(effective_date, '%m/%d/%Y') AS DATE) END AS effective_date,
         nfc_normalize(trim(status)) AS status, nfc_normalize(trim(agent_code)) AS agent_code,
         updated_at, nfc_normalize(trim(remarks)) AS remarks
  FROM policy_src
), nt AS (
  SELECT nfc_normalize(trim(pol_number)) AS pol_number, CAST(line_no AS BIGINT) AS line_no,
         nullif(lower(nfc_normalize(trim(line_of_business))), '') AS line_of_business,
         nfc_normalize(trim(coverage_code)) AS coverage_code, nfc_normalize(trim(holder_name)) AS holder_name,
         nfc_normalize(trim(state)) AS state, CAST(premium AS DECIMAL(12,2)) AS premium,
         CAST(effective_date AS DATE) AS effective_date,
         nfc_normalize(trim(status)) AS status, nfc_normalize(trim(agent_code)) AS agent_code,
         updated_at, nfc_normalize(trim(remarks)) AS remarks
  FROM policy_tgt
)"""

_PREMIUM = r"""CASE WHEN regexp_full_match(trim(replace(premium, ',', '')), '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?')
              THEN CAST(trim(replace(premium, ',', '')) AS DECIMAL(12,2)) END"""

_LOB = "nullif(lower(trim(line_of_business)), '')"

# Keyed comparison: each side reduced to the rows of its latest update per key.
_KEYED = _NORMALIZED + r""",
s_last AS (
  SELECT * FROM ns WHERE pol_number IS NOT NULL
  QUALIFY updated_at = max(updated_at) OVER (PARTITION BY pol_number, line_no)
), t_last AS (
  SELECT * FROM nt
  QUALIFY updated_at = max(updated_at) OVER (PARTITION BY pol_number, line_no)
), s_red AS (
  SELECT pol_number, line_no,
         count(DISTINCT (line_of_business, coverage_code, holder_name, state, premium, effective_date,
                         status, agent_code, remarks)) > 1 AS amb,
         first(line_of_business) AS line_of_business, first(coverage_code) AS coverage_code,
         first(holder_name) AS holder_name, first(state) AS state, first(premium) AS premium,
         first(effective_date) AS effective_date, first(status) AS status, first(agent_code) AS agent_code,
         first(remarks) AS remarks
  FROM s_last GROUP BY pol_number, line_no
), t_red AS (
  SELECT pol_number, line_no,
         count(DISTINCT (line_of_business, coverage_code, holder_name, state, premium, effective_date,
                         status, agent_code, remarks)) > 1 AS amb,
         first(line_of_business) AS line_of_business, first(coverage_code) AS coverage_code,
         first(holder_name) AS holder_name, first(state) AS state, first(premium) AS premium,
         first(effective_date) AS effective_date, first(status) AS status, first(agent_code) AS agent_code,
         first(remarks) AS remarks
  FROM t_last GROUP BY pol_number, line_no
), cmp AS (
  SELECT coalesce(s.pol_number, t.pol_number) AS pol_number, coalesce(s.line_no, t.line_no) AS line_no,
         s.pol_number IS NOT NULL AS in_s, t.pol_number IS NOT NULL AS in_t,
         coalesce(s.amb, false) OR coalesce(t.amb, false) AS amb,
         list_filter([
           CASE WHEN s.agent_code IS DISTINCT FROM t.agent_code THEN 'agent_code' END,
           CASE WHEN s.coverage_code IS DISTINCT FROM t.coverage_code THEN 'coverage_code' END,
           CASE WHEN s.effective_date IS DISTINCT FROM t.effective_date THEN 'effective_date' END,
           CASE WHEN s.holder_name IS DISTINCT FROM t.holder_name THEN 'holder_name' END,
           CASE WHEN s.line_of_business IS DISTINCT FROM t.line_of_business THEN 'line_of_business' END,
           CASE WHEN s.premium IS DISTINCT FROM t.premium THEN 'premium' END,
           CASE WHEN s.remarks IS DISTINCT FROM t.remarks THEN 'remarks' END,
           CASE WHEN s.state IS DISTINCT FROM t.state THEN 'state' END,
           CASE WHEN s.status IS DISTINCT FROM t.status THEN 'status' END], lambda x: x IS NOT NULL) AS diffs,
         s.premium AS s_premium, t.premium AS t_premium, s.status AS s_status, t.status AS t_status
  FROM s_red s FULL OUTER JOIN t_red t ON s.pol_number = t.pol_number AND s.line_no = t.line_no
), classified AS (
  SELECT *, CASE WHEN amb THEN 'ambiguous' WHEN NOT in_t THEN 'missing' WHEN NOT in_s THEN 'extra'
                 WHEN len(diffs) > 0 THEN 'changed' ELSE 'same' END AS outcome
  FROM cmp
)"""

_OUTCOMES = "(VALUES ('missing'), ('extra'), ('changed'), ('same'), ('ambiguous')) o(outcome)"

GROUP_COUNT_RECONCILE_SQL = f"""
WITH s AS (SELECT {_LOB} AS lob FROM policy_src), t AS (SELECT {_LOB} AS lob FROM policy_tgt),
g AS (SELECT lob, true AS src FROM s UNION ALL SELECT lob, false FROM t)
SELECT lob, CAST(count_if(src) AS BIGINT) AS source_rows, CAST(count_if(NOT src) AS BIGINT) AS target_rows,
       CAST(count_if(src) - count_if(NOT src) AS BIGINT) AS diff,
       CASE WHEN count_if(src) = count_if(NOT src) THEN 'PASS' ELSE 'FAIL' END AS status
FROM g GROUP BY lob
"""

DAILY_COUNT_RECONCILE_SQL = """
WITH g AS (SELECT CAST(updated_at AS DATE) AS day, true AS src FROM policy_src
           UNION ALL SELECT CAST(updated_at AS DATE), false FROM policy_tgt)
SELECT day, CAST(count_if(src) AS BIGINT) AS source_rows, CAST(count_if(NOT src) AS BIGINT) AS target_rows,
       CAST(count_if(src) - count_if(NOT src) AS BIGINT) AS diff,
       CASE WHEN count_if(src) = count_if(NOT src) THEN 'PASS' ELSE 'FAIL' END AS status
FROM g GROUP BY day
"""

DUPLICATE_GROUPS_SQL = """
SELECT 'source' AS side, pol_number, CAST(line_no AS BIGINT) AS line_no, count(*) AS n
FROM policy_src GROUP BY pol_number, line_no HAVING count(*) >= 2
UNION ALL
SELECT 'target', pol_number, CAST(line_no AS BIGINT), count(*)
FROM policy_tgt GROUP BY pol_number, line_no HAVING count(*) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM policy_src GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_KEY_REPORT_SQL = """
WITH s AS (SELECT trim(pol_number) AS pol_number, CAST(line_no AS BIGINT) AS line_no, count(*) AS n,
                  count(DISTINCT (pol_number, line_no, line_of_business, coverage_code, holder_name, state, premium,
                                  effective_date, status, agent_code, updated_at, extracted_at, remarks)) AS d
           FROM policy_src WHERE pol_number IS NOT NULL GROUP BY 1, 2),
t AS (SELECT trim(pol_number) AS pol_number, CAST(line_no AS BIGINT) AS line_no, count(*) AS n,
             count(DISTINCT (pol_number, line_no, line_of_business, coverage_code, holder_name, state, premium,
                             effective_date, status, agent_code, updated_at, loaded_at, remarks)) AS d
      FROM policy_tgt WHERE pol_number IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.pol_number, t.pol_number) AS pol_number, coalesce(s.line_no, t.line_no) AS line_no,
       coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(s.d, 0) AS source_distinct, coalesce(t.d, 0) AS target_distinct
FROM s FULL OUTER JOIN t ON s.pol_number = t.pol_number AND s.line_no = t.line_no
WHERE coalesce(s.n, 0) > 1 OR coalesce(t.n, 0) > 1
"""

KEY_SKEW_REPORT_SQL = """
WITH c AS (
  SELECT 'source' AS side, trim(pol_number) AS pol_number, count(*) AS rows,
         (SELECT count(*) FROM policy_src) AS total
  FROM policy_src WHERE pol_number IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'target', trim(pol_number), count(*), (SELECT count(*) FROM policy_tgt)
  FROM policy_tgt WHERE pol_number IS NOT NULL GROUP BY 2
), r AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY rows DESC, pol_number) AS rank FROM c)
SELECT side, CAST(rank AS INTEGER) AS rank, pol_number, rows, rows / total AS share FROM r WHERE rank <= 10
"""

LATE_ROW_REPORT_SQL = """
SELECT CAST(updated_at AS DATE) AS day, count(*) AS rows,
       count_if(extracted_at - updated_at > INTERVAL 24 HOUR) AS late_rows,
       max(epoch_us(extracted_at) - epoch_us(updated_at)) / 3600000000.0 AS max_lag_hours
FROM policy_src GROUP BY 1
"""

LOAD_LAG_PROFILE_SQL = """
WITH p AS (
  SELECT t.loaded_at, (epoch_us(t.loaded_at) - epoch_us(s.extracted_at)) / 60000000.0 AS lag
  FROM policy_tgt t JOIN policy_src s
    ON trim(s.pol_number) = trim(t.pol_number) AND s.line_no = t.line_no AND s.updated_at = t.updated_at
)
SELECT CAST(loaded_at AS DATE) AS day, count(*) AS pairs, avg(lag) AS avg_lag_minutes,
       max(lag) AS max_lag_minutes, count_if(lag > 360) AS over_6h
FROM p GROUP BY 1
"""

MEASURE_SUM_RECONCILE_SQL = f"""
WITH g AS (
  SELECT {_LOB} AS lob, {_PREMIUM} AS premium, true AS src FROM policy_src
  UNION ALL SELECT {_LOB}, CAST(premium AS DECIMAL(12,2)), false FROM policy_tgt
), a AS (
  SELECT lob, CAST(coalesce(sum(premium) FILTER (WHERE src), 0) AS DECIMAL(22,2)) AS source_total,
         CAST(coalesce(sum(premium) FILTER (WHERE NOT src), 0) AS DECIMAL(22,2)) AS target_total,
         count(premium) FILTER (WHERE src) AS source_valued, count(premium) FILTER (WHERE NOT src) AS target_valued
  FROM g GROUP BY lob
)
SELECT *, CAST(source_total - target_total AS DECIMAL(22,2)) AS diff,
       CASE WHEN source_total = target_total THEN 'PASS' ELSE 'FAIL' END AS status
FROM a
"""

ROLLUP_MEASURE_RECONCILE_SQL = f"""
WITH g AS (
  SELECT state, {_LOB} AS lob, {_PREMIUM} AS premium, true AS src FROM policy_src
  UNION ALL SELECT state, {_LOB}, CAST(premium AS DECIMAL(12,2)), false FROM policy_tgt
), a AS (
  SELECT CASE grouping(state, lob) WHEN 0 THEN 'detail' WHEN 1 THEN 'state' ELSE 'all' END AS level,
         state, lob,
         CAST(coalesce(sum(premium) FILTER (WHERE src), 0) AS DECIMAL(22,2)) AS source_total,
         CAST(coalesce(sum(premium) FILTER (WHERE NOT src), 0) AS DECIMAL(22,2)) AS target_total
  FROM g GROUP BY ROLLUP (state, lob)
)
SELECT *, CAST(source_total - target_total AS DECIMAL(22,2)) AS diff FROM a
"""

TEXT_LENGTH_PROFILE_SQL = """
WITH v AS (
  SELECT 'source' AS side, 'remarks' AS column_name, remarks AS x FROM policy_src
  UNION ALL SELECT 'source', 'holder_name', holder_name FROM policy_src
  UNION ALL SELECT 'target', 'remarks', remarks FROM policy_tgt
  UNION ALL SELECT 'target', 'holder_name', holder_name FROM policy_tgt
)
SELECT side, column_name, count(x) AS non_null, CAST(max(length(x)) AS BIGINT) AS max_chars,
       CAST(coalesce(sum(length(x)), 0) AS BIGINT) AS total_chars, count_if(length(x) > 1000) AS over_1000
FROM v GROUP BY side, column_name
"""

_SURVEY_ANSWERS = ("Age, Gender, Country, state, self_employed, family_history, treatment, work_interfere, "
                   "no_employees, remote_work, tech_company, benefits, care_options, wellness_program, seek_help, "
                   "anonymity, leave, mental_health_consequence, phys_health_consequence, coworkers, supervisor, "
                   "mental_health_interview, phys_health_interview, mental_vs_physical, obs_consequence, comments")

MISSING_ROWS_SQL = f"""
SELECT {_SURVEY_ANSWERS} FROM survey_src EXCEPT ALL SELECT {_SURVEY_ANSWERS} FROM survey_tgt
"""

EXTRA_ROWS_SQL = f"""
SELECT {_SURVEY_ANSWERS} FROM survey_tgt EXCEPT ALL SELECT {_SURVEY_ANSWERS} FROM survey_src
"""

TYPE_ALIGNED_MISSING_ROWS_SQL = f"""
SELECT Timestamp, {_SURVEY_ANSWERS}, newcol FROM survey_src
EXCEPT ALL
SELECT Timestamp, {_SURVEY_ANSWERS}, CAST(newcol AS VARCHAR) FROM survey_tgt
"""

TIMESTAMP_GRAIN_RECONCILE_SQL = """
WITH g AS (
  SELECT CAST(try_strptime(Timestamp, '%m/%d/%Y %H:%M') AS DATE) AS day, true AS src FROM survey_src
  UNION ALL SELECT CAST(try_strptime(Timestamp, '%m/%d/%Y') AS DATE), false FROM survey_tgt
)
SELECT day, count_if(src) AS source_rows, count_if(NOT src) AS target_rows,
       CAST(count_if(src) - count_if(NOT src) AS BIGINT) AS diff
FROM g GROUP BY day
"""

_SURVEY_TEXT = ["Gender", "Country", "state", "self_employed", "family_history", "treatment", "work_interfere",
                "no_employees", "remote_work", "tech_company", "benefits", "care_options", "wellness_program",
                "seek_help", "anonymity", "leave", "mental_health_consequence", "phys_health_consequence",
                "coworkers", "supervisor", "mental_health_interview", "phys_health_interview",
                "mental_vs_physical", "obs_consequence", "comments"]

VALUE_FREQUENCY_DIFF_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, true AS src FROM survey_src "
    f"UNION ALL SELECT '{c}', {c}, false FROM survey_tgt" for c in _SURVEY_TEXT) + """)
SELECT column_name, value, count_if(src) AS source_rows, count_if(NOT src) AS target_rows,
       CAST(count_if(src) - count_if(NOT src) AS BIGINT) AS diff
FROM v GROUP BY column_name, value HAVING count_if(src) <> count_if(NOT src)
"""

ROW_COUNT_CHECK_SQL = """
WITH c AS (
  SELECT 'policy' AS case_name, (SELECT count(*) FROM policy_src) AS s, (SELECT count(*) FROM policy_tgt) AS t
  UNION ALL SELECT 'survey', (SELECT count(*) FROM survey_src), (SELECT count(*) FROM survey_tgt)
)
SELECT case_name, 'row_count' AS check_name, CASE WHEN s = t THEN 'PASS' ELSE 'FAIL' END AS status,
       s AS source_value, t AS target_value, s - t AS diff_count
FROM c
"""

DUPLICATE_COUNT_CHECK_SQL = """
WITH c AS (
  SELECT 'policy' AS case_name,
         (SELECT count(*) FROM (SELECT 1 FROM policy_src GROUP BY pol_number, line_no HAVING count(*) > 1)) AS s,
         (SELECT count(*) FROM (SELECT 1 FROM policy_tgt GROUP BY pol_number, line_no HAVING count(*) > 1)) AS t
  UNION ALL
  SELECT 'survey',
         (SELECT count(*) FROM (SELECT *, count(*) AS n FROM survey_src GROUP BY ALL HAVING count(*) > 1)),
         (SELECT count(*) FROM (SELECT *, count(*) AS n FROM survey_tgt GROUP BY ALL HAVING count(*) > 1))
)
SELECT case_name, 'duplicate_count' AS check_name, CASE WHEN s = t THEN 'PASS' ELSE 'FAIL' END AS status,
       s AS source_value, t AS target_value, s - t AS diff_count
FROM c
"""

TABLE_COMPARE_CHECK_SQL = f"""
WITH c AS (
  SELECT 'survey' AS case_name, (SELECT count(*) FROM ({MISSING_ROWS_SQL})) AS n
  UNION ALL
  SELECT 'policy_self', (SELECT count(*) FROM (SELECT * FROM policy_tgt EXCEPT ALL SELECT * FROM policy_tgt))
)
SELECT case_name, 'table_compare' AS check_name, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(NULL AS BIGINT) AS source_value, CAST(NULL AS BIGINT) AS target_value, n AS diff_count
FROM c
"""

NORMALIZED_ROW_DIFF_SQL = "WITH " + _NORMALIZED + """
SELECT * FROM ns EXCEPT ALL SELECT * FROM nt
"""

KEYED_ROW_DIFF_SQL = "WITH " + _KEYED + """
SELECT pol_number, line_no, outcome,
       CASE WHEN outcome = 'changed' THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM classified
"""

LATEST_VERSION_COMPARE_SQL = "WITH " + _KEYED + f"""
SELECT o.outcome, count(c.outcome) AS keys
FROM {_OUTCOMES} LEFT JOIN classified c ON c.outcome = o.outcome GROUP BY o.outcome
"""

INCREMENTAL_WINDOW_RECONCILE_SQL = LATEST_VERSION_COMPARE_SQL.replace(
    "FROM policy_src", "FROM policy_src WHERE updated_at >= TIMESTAMP '2026-06-01' AND updated_at < TIMESTAMP '2026-07-01'"
).replace(
    "FROM policy_tgt", "FROM policy_tgt WHERE updated_at >= TIMESTAMP '2026-06-01' AND updated_at < TIMESTAMP '2026-07-01'")

CHANGED_COLUMN_COUNTS_SQL = "WITH " + _KEYED + """,
m AS (SELECT * FROM classified WHERE outcome IN ('changed', 'same')),
names AS (SELECT unnest(['line_of_business', 'coverage_code', 'holder_name', 'state', 'premium',
                         'effective_date', 'status', 'agent_code', 'remarks']) AS column_name)
SELECT n.column_name,
       (SELECT count(*) FROM m WHERE outcome = 'changed' AND list_contains(diffs, n.column_name)) AS changed_keys,
       CASE WHEN (SELECT count(*) FROM m) > 0
            THEN (SELECT count(*) FROM m WHERE outcome = 'changed' AND list_contains(diffs, n.column_name))
                 / (SELECT count(*) FROM m) END AS share
FROM names n
"""

PREMIUM_VALUE_DRIFT_SQL = "WITH " + _KEYED + """,
m AS (
  SELECT s_premium, t_premium, CAST(t_premium - s_premium AS DECIMAL(22,2)) AS delta
  FROM classified WHERE outcome IN ('changed', 'same')
), b AS (
  SELECT CASE WHEN s_premium IS NULL AND t_premium IS NULL THEN 'equal'
              WHEN s_premium IS NULL THEN 'null_source' WHEN t_premium IS NULL THEN 'null_target'
              WHEN delta = 0 THEN 'equal' WHEN abs(delta) <= 0.01 THEN 'cent'
              WHEN abs(delta) <= 1.00 THEN 'unit' ELSE 'large' END AS bucket, delta
  FROM m
)
SELECT n.bucket, count(b.bucket) AS keys, CAST(coalesce(sum(b.delta), 0) AS DECIMAL(22,2)) AS total_delta
FROM (VALUES ('equal'), ('cent'), ('unit'), ('large'), ('null_source'), ('null_target')) n(bucket)
LEFT JOIN b ON b.bucket = n.bucket GROUP BY n.bucket
"""

STATUS_TRANSITION_MATRIX_SQL = "WITH " + _KEYED + """
SELECT s_status AS source_status, t_status AS target_status, count(*) AS keys
FROM classified WHERE outcome IN ('changed', 'same') GROUP BY ALL
"""

UNICODE_ONLY_DIFFS_SQL = """
SELECT trim(s.pol_number) AS pol_number, CAST(s.line_no AS BIGINT) AS line_no, count(*) AS pairs
FROM policy_src s JOIN policy_tgt t ON trim(s.pol_number) = trim(t.pol_number) AND s.line_no = t.line_no
WHERE s.holder_name <> t.holder_name AND nfc_normalize(s.holder_name) = nfc_normalize(t.holder_name)
GROUP BY 1, 2
"""

COSMETIC_DIFF_COUNTS_SQL = "WITH p AS (SELECT s.*, t.line_of_business AS t_line_of_business, " + ", ".join(
    f"t.{c} AS t_{c}" for c in ["coverage_code", "holder_name", "state", "status", "agent_code", "remarks"]) + """
  FROM policy_src s JOIN policy_tgt t ON trim(s.pol_number) = trim(t.pol_number) AND s.line_no = t.line_no)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"count_if({c} IS DISTINCT FROM t_{c} AND lower(nfc_normalize(trim({c}))) IS NOT DISTINCT FROM "
    f"lower(nfc_normalize(trim(t_{c})))) AS cosmetic_pairs, "
    f"count_if(lower(nfc_normalize(trim({c}))) IS DISTINCT FROM lower(nfc_normalize(trim(t_{c})))) AS real_pairs "
    f"FROM p" for c in ["line_of_business", "coverage_code", "holder_name", "state", "status", "agent_code",
                        "remarks"])

LATEST_VERSION_PER_KEY_SQL = """
SELECT * REPLACE (trim(pol_number) AS pol_number) FROM policy_src WHERE pol_number IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY trim(pol_number), line_no
  ORDER BY updated_at DESC, extracted_at DESC, line_of_business ASC NULLS FIRST, coverage_code ASC NULLS FIRST,
           holder_name ASC NULLS FIRST, state ASC NULLS FIRST, premium ASC NULLS FIRST,
           effective_date ASC NULLS FIRST, status ASC NULLS FIRST, agent_code ASC NULLS FIRST,
           remarks ASC NULLS FIRST) = 1
"""

CONTRACT_TABLE_SQL = r"""
WITH named AS (SELECT * FROM contract_cells WHERE cell_a IS NOT NULL AND trim(cell_a) <> ''),
w AS (SELECT sheet AS dataset, cell_a AS column_name, min(row_no) AS ordinal, arg_max(cell_b, row_no) AS declared_type
      FROM named GROUP BY 1, 2),
b AS (SELECT *, regexp_replace(lower(trim(regexp_extract(declared_type, '^([^(<]*)', 1))), 'type$', '') AS cut FROM w)
SELECT dataset, ordinal, column_name, declared_type,
       CASE cut WHEN 'int' THEN 'integer' WHEN 'bigint' THEN 'long' WHEN 'smallint' THEN 'short'
                WHEN 'tinyint' THEN 'byte' WHEN 'varchar' THEN 'string' WHEN 'char' THEN 'string'
                WHEN 'numeric' THEN 'decimal' WHEN 'timestampntz' THEN 'timestamp_ntz' ELSE cut END AS base_type
FROM b
"""

SELECT_CASES_SQL = r"""
WITH c AS (
  SELECT *, nullif(regexp_replace(regexp_replace(regexp_replace(sql_text, '^\s+|\s+$', '', 'g'), ';$', ''), '\s+$', ''), '') AS sql
  FROM suite_cases WHERE run_flag = 'Y'
), d AS (
  SELECT *,
    CASE WHEN source_path IS NULL OR regexp_full_match(source_path, '\s*')
           OR target_path IS NULL OR regexp_full_match(target_path, '\s*')
           OR (action = 'DupCount' AND sql IS NULL) THEN 'SKIPPED'
         WHEN action NOT IN ('RowCount', 'ResultCount', 'DupCount', 'ColCount', 'Schema', 'SchemaDF', 'CompareTable')
           OR (action <> 'Schema' AND coalesce(lower(trim(source_format)) NOT IN ('csv', 'xml', 'parquet'), true))
           OR coalesce(lower(trim(target_format)) NOT IN ('csv', 'xml', 'parquet'), true) THEN 'ERROR'
         ELSE 'RUN' END AS disposition
  FROM c
)
SELECT row_no, testcase_name AS case_name, action, source_format, source_path, target_format, target_path, sql,
       disposition
FROM d
"""

SQL_EACH_SIDE_SQL = """
SELECT 'source' AS side, pol_number, CAST(line_no AS BIGINT) AS line_no, count(*) AS cnt
FROM policy_src GROUP BY pol_number, line_no HAVING count(*) > 1
UNION ALL
SELECT 'target', pol_number, CAST(line_no AS BIGINT), count(*)
FROM policy_tgt GROUP BY pol_number, line_no HAVING count(*) > 1
"""

SQL_COMPARE_ROWS_SQL = """
WITH s AS (SELECT trim(pol_number) p, line_no l, status FROM policy_src),
     t AS (SELECT pol_number p, line_no l, status FROM policy_tgt)
SELECT s.* FROM s JOIN t ON s.p = t.p AND s.l = t.l WHERE s.status IS DISTINCT FROM t.status
"""

EVIDENCE_SAMPLE_SQL = """
WITH d AS (
  SELECT pol_number, line_no, line_of_business, coverage_code, holder_name, state, premium, effective_date,
         status, agent_code, updated_at, extracted_at, remarks FROM policy_src
  EXCEPT ALL
  SELECT pol_number, CAST(line_no AS BIGINT), line_of_business, coverage_code, holder_name, state,
         CAST(premium AS VARCHAR), strftime(effective_date, '%Y-%m-%d'), status, agent_code, updated_at,
         loaded_at, remarks FROM policy_tgt
)
SELECT CAST(row_number() OVER (ORDER BY pol_number NULLS FIRST, line_no NULLS FIRST, line_of_business NULLS FIRST,
                                         coverage_code NULLS FIRST, holder_name NULLS FIRST) AS INTEGER) AS rank,
       pol_number, line_no, line_of_business, coverage_code, holder_name
FROM d ORDER BY rank LIMIT 20
"""


POLICY_SURPLUS_ROWS_SQL = "WITH " + _NORMALIZED + """
SELECT * FROM nt EXCEPT ALL SELECT * FROM ns
"""

# Rows behind the watermark: the greatest update time of rows extracted
# strictly earlier, minus 24 hours.
LATE_ROWS_SQL = """
WITH w AS (
  SELECT *, max(updated_at) OVER (ORDER BY extracted_at
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
  FROM policy_src
)
SELECT pol_number, line_no, updated_at, extracted_at FROM w WHERE updated_at < seen - INTERVAL 24 HOUR
"""

MISSING_KEYS_SQL = """
SELECT trim(s.pol_number) AS pol_number, s.line_no, count(*) AS source_rows
FROM policy_src s
WHERE s.pol_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM policy_tgt t WHERE trim(t.pol_number) = trim(s.pol_number) AND t.line_no = s.line_no)
GROUP BY 1, 2
"""

COLUMN_NAME_DIFF_SQL = """
WITH c AS (
  SELECT CASE WHEN table_name LIKE 'policy%' THEN 'policy' ELSE 'survey' END AS dataset,
         CASE WHEN table_name LIKE '%_src' THEN 'source' ELSE 'target' END AS side,
         lower(column_name) AS column_name
  FROM information_schema.columns
  WHERE table_name IN ('policy_src', 'policy_tgt', 'survey_src', 'survey_tgt')
), s AS (SELECT DISTINCT dataset, column_name FROM c WHERE side = 'source'),
   t AS (SELECT DISTINCT dataset, column_name FROM c WHERE side = 'target')
SELECT dataset, column_name, 'source' AS only_in FROM (SELECT * FROM s EXCEPT SELECT * FROM t)
UNION ALL
SELECT dataset, column_name, 'target' FROM (SELECT * FROM t EXCEPT SELECT * FROM s)
"""

SCHEMA_CATALOG_SQL = r"""
WITH c AS (
  SELECT CASE WHEN table_name LIKE 'policy%' THEN 'policy' WHEN table_name LIKE 'survey%' THEN 'survey'
              ELSE 'sheets' END AS dataset,
         CASE WHEN table_name IN ('policy_src', 'survey_src', 'suite_cases') THEN 'source' ELSE 'target' END AS side,
         CAST(ordinal_position AS BIGINT) AS ordinal, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double'
                        ELSE lower(data_type) END AS data_type,
         is_nullable = 'YES' AS nullable
  FROM information_schema.columns
  WHERE table_name IN ('policy_src', 'policy_tgt', 'survey_src', 'survey_tgt', 'suite_cases', 'contract_cells')
)
SELECT dataset, side, ordinal, column_name, data_type, regexp_extract(data_type, '^([^(<]*)', 1) AS base_type, nullable
FROM c
"""

# Column layouts of the policy and survey sides, as (name, kind) in table order.
_POLICY_SRC = [("pol_number", "text"), ("line_no", "int"), ("line_of_business", "text"), ("coverage_code", "text"),
               ("holder_name", "text"), ("state", "text"), ("premium", "text"), ("effective_date", "text"),
               ("status", "text"), ("agent_code", "text"), ("updated_at", "ts"), ("extracted_at", "ts"),
               ("remarks", "text")]
_POLICY_TGT = [("pol_number", "text"), ("line_no", "int"), ("line_of_business", "text"), ("coverage_code", "text"),
               ("holder_name", "text"), ("state", "text"), ("premium", "decimal"), ("effective_date", "date"),
               ("status", "text"), ("agent_code", "text"), ("updated_at", "ts"), ("loaded_at", "ts"),
               ("remarks", "text")]
_SURVEY = [("Timestamp", "text"), ("Age", "int")] + [(c, "text") for c in _SURVEY_TEXT] + [("newcol", "text")]
_SURVEY_TGT = _SURVEY[:-1] + [("newcol", "int")]


def _as_text(col: str, kind: str) -> str:
    if kind == "ts":
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')"
    if kind == "date":
        return f"strftime({col}, '%Y-%m-%d')"
    return f"CAST({col} AS VARCHAR)"


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{side}' AS side, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
    f"{_as_text(f'min({c})', k)} AS min_value, {_as_text(f'max({c})', k)} AS max_value FROM {table}"
    for side, table, layout in (("source", "policy_src", _POLICY_SRC), ("target", "policy_tgt", _POLICY_TGT))
    for c, k in layout)


def _null_counts(dataset: str, side: str, table: str, layout: list) -> str:
    parts = []
    for c, k in layout:
        q = f'"{c}"'
        blanks = f"count_if(regexp_full_match({q}, '\\s*'))" if k == "text" else "0"
        na = f"count_if(trim({q}) = 'NA')" if k == "text" else "0"
        parts.append(f"SELECT '{dataset}' AS dataset, '{side}' AS side, '{c}' AS column_name, count(*) AS rows, "
                     f"count(*) - count({q}) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
                     f"CAST({na} AS BIGINT) AS na_text FROM {table}")
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = " UNION ALL ".join([
    _null_counts("policy", "source", "policy_src", _POLICY_SRC),
    _null_counts("policy", "target", "policy_tgt", _POLICY_TGT),
    _null_counts("survey", "source", "survey_src", _SURVEY),
    _null_counts("survey", "target", "survey_tgt", _SURVEY_TGT),
])


def _schema_equality(case_name: str, source: str, target: str) -> str:
    cols = ("SELECT ordinal_position AS ord, column_name AS name, data_type AS dt, is_nullable AS nl "
            "FROM information_schema.columns WHERE table_name = '{}'")
    return f"""
SELECT '{case_name}' AS case_name, 'schema_equality' AS check_name,
       CASE WHEN count_if(NOT same) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       count(s_ord) AS source_value, count(t_ord) AS target_value, count_if(NOT same) AS diff_count
FROM (
  SELECT s.ord AS s_ord, t.ord AS t_ord,
         coalesce(s.name = t.name AND s.dt = t.dt AND s.nl = t.nl, false) AS same
  FROM ({cols.format(source)}) s FULL OUTER JOIN ({cols.format(target)}) t ON s.ord = t.ord
)"""


SCHEMA_EQUALITY_CHECK_SQL = " UNION ALL ".join([
    _schema_equality("policy", "policy_src", "policy_tgt"),
    _schema_equality("survey", "survey_src", "survey_tgt"),
    _schema_equality("policy_self", "policy_tgt", "policy_tgt"),
])

SCHEMA_DRIFT_REPORT_SQL = r"""
WITH c AS (
  SELECT CASE WHEN table_name LIKE 'policy%' THEN 'policy' ELSE 'survey' END AS dataset,
         CASE WHEN table_name LIKE '%_src' THEN 's' ELSE 't' END AS side,
         ordinal_position AS ord, column_name AS name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double'
                        ELSE lower(data_type) END AS dt,
         is_nullable AS nl
  FROM information_schema.columns WHERE table_name IN ('policy_src', 'policy_tgt', 'survey_src', 'survey_tgt')
), s AS (SELECT * FROM c WHERE side = 's'), t AS (SELECT * FROM c WHERE side = 't'),
exact AS (
  SELECT coalesce(s.dataset, t.dataset) AS dataset, s.name AS sn, t.name AS tn, s.ord AS so, t.ord AS tord,
         s.dt AS sdt, t.dt AS tdt, s.nl AS snl, t.nl AS tnl
  FROM s FULL OUTER JOIN t ON s.dataset = t.dataset AND s.name = t.name
), matched AS (
  SELECT dataset, sn AS column_name,
         CASE WHEN sdt <> tdt THEN 'retyped' WHEN so <> tord THEN 'moved' WHEN snl <> tnl THEN 'nullability' END
           AS change, sdt AS source_type, tdt AS target_type
  FROM exact WHERE sn IS NOT NULL AND tn IS NOT NULL
), s_left AS (SELECT dataset, sn, sdt FROM exact WHERE tn IS NULL),
   t_left AS (SELECT dataset, tn, tdt FROM exact WHERE sn IS NULL)
SELECT * FROM matched WHERE change IS NOT NULL
UNION ALL
SELECT coalesce(a.dataset, b.dataset), coalesce(a.sn, b.tn),
       CASE WHEN a.sn IS NOT NULL AND b.tn IS NOT NULL THEN 'case_changed'
            WHEN a.sn IS NOT NULL THEN 'dropped' ELSE 'added' END,
       a.sdt, b.tdt
FROM s_left a FULL OUTER JOIN t_left b ON a.dataset = b.dataset AND lower(a.sn) = lower(b.tn)
"""

_REJECTED = r"""(line_no NOT BETWEEN -2147483648 AND 2147483647
           OR (premium IS NOT NULL AND NOT regexp_full_match(trim(replace(premium, ',', '')), '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?'))
           OR (effective_date IS NOT NULL AND NOT coalesce(regexp_full_match(effective_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND try_strptime(effective_date, '%m/%d/%Y') IS NOT NULL, false)))"""

TARGET_REPAIR_SQL = "WITH " + _KEYED + f""",
raw AS (
  SELECT nfc_normalize(trim(pol_number)) AS p, CAST(line_no AS BIGINT) AS l, updated_at AS u, {_REJECTED} AS rejected FROM policy_src
), newest AS (
  SELECT p, l, max(u) AS u, arg_max(rejected, (u, rejected)) AS rejected FROM raw WHERE p IS NOT NULL GROUP BY p, l
), t_newest AS (
  SELECT pol_number AS p, line_no AS l, max(updated_at) AS u FROM nt GROUP BY ALL
), decided AS (
  SELECT c.pol_number, c.line_no, n.u AS updated_at,
         CASE WHEN c.outcome = 'ambiguous' THEN 'review'
              WHEN c.outcome IN ('missing', 'changed') AND n.rejected THEN 'review'
              WHEN c.outcome = 'extra' AND EXISTS (SELECT 1 FROM raw r WHERE r.p IS NULL AND r.l = t.l AND r.u = t.u) THEN 'review'
              WHEN c.outcome = 'missing' THEN 'insert' WHEN c.outcome = 'changed' THEN 'update' ELSE 'delete' END AS change
  FROM classified c LEFT JOIN newest n ON n.p = c.pol_number AND n.l = c.line_no
       LEFT JOIN t_newest t ON t.p = c.pol_number AND t.l = c.line_no
  WHERE c.outcome <> 'same'
)
SELECT d.pol_number, d.line_no, d.change,
       array_to_string(list_transform(string_split(s.line_of_business, ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS line_of_business,
       s.coverage_code, s.holder_name, s.state, s.premium, s.effective_date, s.status, s.agent_code,
       CASE WHEN s.pol_number IS NOT NULL THEN d.updated_at END AS updated_at, s.remarks
FROM decided d LEFT JOIN s_red s ON s.pol_number = d.pol_number AND s.line_no = d.line_no AND d.change IN ('insert', 'update')
"""

PREMIUM_BRIDGE_SQL = f"""
WITH s AS (
  SELECT trim(pol_number) AS p, line_no AS l, updated_at AS u, {_PREMIUM} AS v FROM policy_src
), t AS (
  SELECT trim(pol_number) AS p, CAST(line_no AS BIGINT) AS l, updated_at AS u, premium AS v FROM policy_tgt
), sr AS (
  SELECT *, row_number() OVER (PARTITION BY p, l ORDER BY u DESC, v IS NULL, v DESC) AS n FROM s WHERE p IS NOT NULL
), tr AS (
  SELECT *, row_number() OVER (PARTITION BY p, l ORDER BY u DESC, v IS NULL, v DESC) AS n FROM t
), j AS (
  SELECT s.p IS NOT NULL AS in_s, t.n IS NOT NULL AS in_t, s.v AS sv, t.v AS tv
  FROM (SELECT * FROM sr WHERE n = 1) s FULL OUTER JOIN (SELECT * FROM tr WHERE n = 1) t ON s.p = t.p AND s.l = t.l
), steps AS (
  SELECT 'source_total' AS step, count(*) AS items, sum(v) AS amount FROM s
  UNION ALL SELECT 'no_policy_number', count(*), -sum(v) FROM s WHERE p IS NULL
  UNION ALL SELECT 'source_repeats', count(*), -sum(v) FROM sr WHERE n > 1
  UNION ALL SELECT 'missing', count(*), -sum(sv) FROM j WHERE in_s AND NOT in_t
  UNION ALL SELECT 'source_blank', count(*), sum(tv) FROM j WHERE in_s AND in_t AND sv IS NULL AND tv IS NOT NULL
  UNION ALL SELECT 'target_blank', count(*), -sum(sv) FROM j WHERE in_s AND in_t AND tv IS NULL AND sv IS NOT NULL
  UNION ALL SELECT 'changed', count(*), sum(tv - sv) FROM j WHERE in_s AND in_t AND sv <> tv
  UNION ALL SELECT 'extra', count(*), sum(tv) FROM j WHERE in_t AND NOT in_s
  UNION ALL SELECT 'target_repeats', count(*), sum(v) FROM tr WHERE n > 1
  UNION ALL SELECT 'target_total', count(*), sum(v) FROM t
)
SELECT step, items, CAST(coalesce(amount, 0) AS DECIMAL(22,2)) AS amount FROM steps
"""

RECONCILE_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT case_name, check_name, run_at, run_id, status FROM check_history
), v AS (
  SELECT *, status <> 'PASS' AS failed,
         lag(status) OVER (PARTITION BY case_name, check_name ORDER BY run_at, run_id) AS before
  FROM r WHERE status IN ('PASS', 'FAIL', 'ERROR')
), f AS (
  SELECT case_name, check_name, count(*) AS failed_runs, count_if(before IS NULL OR before = 'PASS') AS breaks,
         min((run_at, run_id)) AS first_failure, max((run_at, run_id)) AS last_failure
  FROM v WHERE failed GROUP BY ALL
), x AS (
  SELECT v.case_name, v.check_name, min((v.run_at, v.run_id)) AS fix
  FROM v JOIN f USING (case_name, check_name) WHERE NOT v.failed AND (v.run_at, v.run_id) > f.last_failure GROUP BY ALL
), n AS (
  SELECT case_name, check_name, count(*) AS runs FROM r GROUP BY ALL
)
SELECT case_name, check_name, runs, coalesce(failed_runs, 0) AS failed_runs, coalesce(breaks, 0) AS breaks,
       first_failure[2] AS first_failed_run, first_failure[1] AS first_failed_at, fix[2] AS fixed_run, fix[1] AS fixed_at,
       CASE WHEN f.case_name IS NULL THEN 'clean' WHEN fix IS NOT NULL THEN 'fixed' ELSE 'failing' END AS state
FROM n LEFT JOIN f USING (case_name, check_name) LEFT JOIN x USING (case_name, check_name)
"""


def _column_draft(table: str, ordinal: int, column: str, kind: str) -> str:
    name = f'"{column}"'
    if kind != "text":
        return f"""SELECT '{table}' AS dataset, {ordinal} AS ordinal, '{column}' AS column_name, '{kind}' AS declared_type,
  count_if({name} IS NULL) = 0 AS required, CAST(NULL AS BIGINT) AS max_length FROM {table}"""
    return rf"""
SELECT '{table}' AS dataset, {ordinal} AS ordinal, '{column}' AS column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(v IS NULL OR (regexp_full_match(n, '-?(0|[1-9][0-9]*)') AND TRY_CAST(n AS BIGINT) IS NOT NULL)) THEN 'bigint'
            WHEN bool_and(regexp_full_match(n, '-?(0|[1-9][0-9]*)(\.[0-9]+)?')) AND max(w) + max(s) <= 38 THEN 'decimal(' || (max(w) + max(s)) || ',' || max(s) || ')'
            WHEN bool_and(v IS NULL OR (regexp_full_match(v, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime(v, '%m/%d/%Y') IS NOT NULL)) THEN 'date'
            WHEN bool_and(v IS NULL OR (regexp_full_match(v, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') AND try_strptime(v, '%m/%d/%Y %H:%M') IS NOT NULL)) THEN 'timestamp'
            ELSE 'string' END AS declared_type,
       count(*) = count(v) AS required, max(CASE WHEN v IS NOT NULL THEN length({name}) END) AS max_length
FROM (SELECT *, length(split_part(replace(n, '-', ''), '.', 1)) AS w, length(split_part(n, '.', 2)) AS s
      FROM (SELECT {name}, v, replace(v, ',', '') AS n
            FROM (SELECT {name}, CASE WHEN trim({name}) NOT IN ('', 'NA') THEN trim({name}) END AS v FROM {table})))"""


CONTRACT_DRAFT_SQL = " UNION ALL ".join(
    _column_draft(table, i, c, {"int": "bigint", "ts": "timestamp_ntz"}.get(kind, kind))
    for table, layout in (("policy_src", _POLICY_SRC), ("survey_src", _SURVEY)) for i, (c, kind) in enumerate(layout, 1))

# The log's states (v is NULL once a line has ended) and the periods they make.
_TOLD = """
st AS (
  SELECT line_id, changed_at, CASE WHEN op <> 'D' THEN {'a': state, 'b': coverage_code, 'c': agent_code, 'd': status, 'e': premium} END AS v
  FROM line_changes QUALIFY row_number() OVER (PARTITION BY line_id, changed_at ORDER BY change_id DESC) = 1
), steps AS (
  SELECT *, lag(v) OVER (PARTITION BY line_id ORDER BY changed_at) AS before,
         lead(changed_at) OVER (PARTITION BY line_id ORDER BY changed_at) AS next FROM st
), told AS (
  SELECT * FROM (SELECT line_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY line_id ORDER BY changed_at) AS valid_to, v
                 FROM steps WHERE v IS DISTINCT FROM before) WHERE v IS NOT NULL
), held AS (
  SELECT *, {'a': state, 'b': coverage_code, 'c': agent_code, 'd': status, 'e': premium} AS v FROM line_history
)"""

HISTORY_REPAIR_SQL = "WITH " + _TOLD + """,
matched AS (
  SELECT t.line_id, t.valid_from, t.valid_to, t.v, min(h.history_id) AS history_id
  FROM told t LEFT JOIN held h ON h.line_id = t.line_id AND h.valid_from = t.valid_from AND h.valid_to IS NOT DISTINCT FROM t.valid_to AND h.v = t.v
  GROUP BY ALL
)
SELECT CASE WHEN history_id IS NULL THEN 'insert' ELSE 'keep' END AS change, history_id, line_id, valid_from, valid_to,
       v.a AS state, v.b AS coverage_code, v.c AS agent_code, v.d AS status, v.e AS premium FROM matched
UNION ALL
SELECT 'delete', history_id, line_id, valid_from, valid_to, state, coverage_code, agent_code, status, premium
FROM line_history WHERE history_id NOT IN (SELECT history_id FROM matched WHERE history_id IS NOT NULL)
"""

_OUTCOME = _TOLD + """,
seen AS (
  SELECT h.history_id, max(s.changed_at) AS last_at, max(CASE WHEN s.v = h.v THEN s.changed_at END) AS match_at, count(s.v) AS valued
  FROM held h LEFT JOIN steps s ON s.line_id = h.line_id AND s.changed_at <= h.loaded_at GROUP BY h.history_id
), outcomes AS (
  SELECT h.*, last_at, match_at, CASE WHEN valued = 0 THEN 'unknown' WHEN match_at = last_at THEN 'current'
         WHEN match_at IS NOT NULL THEN 'stale' ELSE 'wrong' END AS outcome
  FROM held h JOIN seen USING (history_id)
)"""

STALE_LOAD_CHECK_SQL = "WITH " + _OUTCOME + """
SELECT o.history_id, o.line_id, o.outcome, o.last_at AS source_changed_at, CASE WHEN o.outcome = 'stale' THEN s.next END AS stale_since
FROM outcomes o LEFT JOIN steps s ON s.line_id = o.line_id AND s.changed_at = o.match_at
"""

VALIDITY_AUDIT_SQL = "WITH " + _TOLD + """,
c AS (
  SELECT line_id, valid_from AS f, coalesce(valid_to, TIMESTAMP '9999-01-01') AS t FROM line_history WHERE valid_to IS NULL OR valid_to > valid_from
), points AS (
  SELECT line_id, f AS a FROM c UNION SELECT line_id, t FROM c
), pieces AS (
  SELECT * FROM (SELECT line_id, a, lead(a) OVER (PARTITION BY line_id ORDER BY a) AS b FROM points) WHERE b IS NOT NULL
), counted AS (
  SELECT p.line_id, p.a, p.b, count(c.f) AS n FROM pieces p LEFT JOIN c ON c.line_id = p.line_id AND c.f <= p.a AND c.t >= p.b GROUP BY ALL
), kinds AS (
  SELECT *, CASE WHEN n = 0 THEN 'gap' WHEN n > 1 THEN 'overlap' END AS problem FROM counted
), islands AS (
  SELECT *, count_if(new) OVER (PARTITION BY line_id ORDER BY a) AS island
  FROM (SELECT *, problem IS DISTINCT FROM lag(problem) OVER (PARTITION BY line_id ORDER BY a) AS new FROM kinds)
), found AS (
  SELECT line_id, problem, min(a) AS span_from, nullif(max(b), TIMESTAMP '9999-01-01') AS span_to, max(n) AS most_rows
  FROM islands WHERE problem IS NOT NULL GROUP BY line_id, problem, island
)
SELECT line_id, problem, span_from, span_to, most_rows,
       problem = 'gap' AND NOT EXISTS (SELECT 1 FROM told t WHERE t.line_id = f.line_id AND t.valid_from < f.span_to
                                       AND (t.valid_to IS NULL OR t.valid_to > f.span_from)) AS expected
FROM found f
UNION ALL
SELECT DISTINCT line_id, 'empty', valid_from, CAST(NULL AS TIMESTAMP), 0, false FROM line_history WHERE valid_to <= valid_from
"""

_HOTSPOT_COLUMNS = ["agent_code", "coverage_code", "state", "status"]

FAULT_HOTSPOTS_SQL = "WITH " + _OUTCOME + f""",
g AS (
  SELECT {", ".join(f"1 - grouping({c}) AS has_{c}" for c in _HOTSPOT_COLUMNS)}, {", ".join(_HOTSPOT_COLUMNS)},
         count(*) AS rows, count_if(outcome = 'wrong') AS faults
  FROM outcomes GROUP BY CUBE ({", ".join(_HOTSPOT_COLUMNS)})
), sized AS (
  SELECT *, {" + ".join(f"has_{c}" for c in _HOTSPOT_COLUMNS)} AS size FROM g
), total AS (
  SELECT rows AS n, faults AS f FROM sized WHERE size = 0
)
SELECT array_to_string(list_filter([{", ".join(f"CASE WHEN has_{c} = 1 THEN '{c}' END" for c in _HOTSPOT_COLUMNS)}], lambda x: x IS NOT NULL), ',') AS attributes,
       {", ".join(_HOTSPOT_COLUMNS)}, rows, faults, faults / rows AS share, (faults / rows) / (f / n) AS lift
FROM sized s, total
WHERE size BETWEEN 1 AND 3 AND faults >= 10 AND faults * n >= 3 * f * rows AND NOT EXISTS (
  SELECT 1 FROM sized p WHERE p.size BETWEEN 1 AND s.size - 1 AND 2 * s.faults * p.rows < 3 * p.faults * s.rows
  AND {" AND ".join(f"(p.has_{c} = 0 OR (s.has_{c} = 1 AND p.{c} IS NOT DISTINCT FROM s.{c}))" for c in _HOTSPOT_COLUMNS)})
"""

VOLUME_WATCH_SQL = """
WITH c AS (
  SELECT DISTINCT case_name, run_id, run_at, status, source_value FROM check_history WHERE check_name = 'row_count' AND source_value IS NOT NULL
), m AS (
  SELECT *, CASE WHEN count(*) OVER w >= 7 THEN median(source_value) OVER w END AS expected
  FROM c WINDOW w AS (PARTITION BY case_name ORDER BY run_at, run_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN expected > 0 THEN (source_value - expected) / expected END AS deviation,
       coalesce(expected > 0 AND 10 * abs(source_value - expected) > expected, false) AS alarm FROM m
"""
