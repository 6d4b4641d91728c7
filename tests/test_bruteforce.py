"""Jobs without reference SQL, checked against plain-Python brute force over
the same tables (regular and odd)."""

from __future__ import annotations

import datetime
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from parity.plans import checks, policy
from tests.conftest import tables_dir

NORMALIZED = ["pol_number", "line_no", "line_of_business", "coverage_code", "holder_name", "state", "premium",
              "effective_date", "status", "agent_code", "updated_at", "remarks"]
SIMILAR = NORMALIZED[2:]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return tables_dir(request.param)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _normalized(spark, folder):
    s, t = policy.normalized_pair(spark, folder)
    return [tuple(r) for r in s.collect()], [tuple(r) for r in t.collect()]


def test_near_match_pairing(spark, folder):
    s, t = _normalized(spark, folder)
    missing = Counter(s) - Counter(t)
    surplus = Counter(t) - Counter(s)
    by_key = defaultdict(list)
    for row in surplus:
        by_key[(row[0], row[1])].append(row)
    want = Counter()
    for row, copies in missing.items():
        cands = by_key.get((row[0], row[1])) if row[0] is not None else None
        if not cands:
            continue
        scored = []
        for c in cands:
            diff = sorted(n for n, a, b in zip(NORMALIZED, row, c) if n in SIMILAR and a != b)
            scored.append((-(len(SIMILAR) - len(diff)), diff))
        best = min(scored)
        want[(row[0], row[1], -best[0], tuple(best[1]))] += copies
    got = Counter((r.pol_number, r.line_no, r.best_similarity, tuple(r.differing_columns))
                  for r in policy.near_match_pairing(spark, folder).collect())
    assert got == want


def test_bucket_fingerprint_diff(spark, folder):
    s, t = _normalized(spark, folder)
    sb, tb = defaultdict(Counter), defaultdict(Counter)
    for row in s:
        sb[row[1] % 1024][row] += 1
    for row in t:
        tb[row[1] % 1024][row] += 1
    want = {}
    for b in set(sb) | set(tb):
        ns, nt = sum(sb[b].values()), sum(tb[b].values())
        if sb[b] != tb[b]:
            want[b] = (ns, nt, "count" if ns != nt else "content")
    got = {r.bucket: (r.source_rows, r.target_rows, r.reason) for r in policy.bucket_fingerprint_diff(spark, folder).collect()}
    assert got == want


def test_table_fingerprint_compare(spark, folder):
    src, tgt = _table(folder, "survey_src"), _table(folder, "survey_tgt")
    cols = list(src[0].keys())[1:27] if src else []
    a = Counter(tuple(r[c] for c in cols) for r in src)
    b = Counter(tuple(r[c] for c in cols) for r in tgt)
    got = {r.dataset: (r.source_rows, r.target_rows, r.same) for r in checks.table_fingerprint_compare(spark, folder).collect()}
    n = len(_table(folder, "policy_tgt"))
    assert got == {"survey": (len(src), len(tgt), a == b), "policy_self": (n, n, True)}


def test_sampled_mismatch_rate_covers_exact_rate(spark, folder):
    s, t = _normalized(spark, folder)
    exact = sum((Counter(s) - Counter(t)).values()) / len(s)
    r = policy.sampled_mismatch_rate(spark, folder, seed=7).collect()[0]
    assert r.sample_rows == len(s) if len(s) <= 10_000 else r.sample_rows >= 10_000
    assert abs(r.estimate - exact) <= 0.01 and r.low <= exact <= r.high


def test_approx_distinct_within_five_percent(spark, folder):
    src, tgt = _table(folder, "policy_src"), _table(folder, "policy_tgt")

    def exact(rows, col):
        vals = {(r[col].strip(" ") if col == "pol_number" else r[col]) for r in rows if r[col] is not None}
        return len(vals)
    for r in policy.approx_distinct_reconcile(spark, folder).collect():
        for got, rows in ((r.source_distinct, src), (r.target_distinct, tgt)):
            want = exact(rows, r.column_name)
            assert abs(got - want) <= 0.05 * want + 1e-9


def test_approx_quantiles_rank_error(spark, folder):
    got = policy.approx_premium_quantiles(spark, folder).collect()
    pattern = re.compile(r"^[+-]?[0-9]{1,10}(\.[0-9]{1,2})?$")
    src = []
    for r in _table(folder, "policy_src"):
        p = r["premium"]
        if p is not None:
            text = p.replace(",", "").strip(" ")
            if pattern.match(text):
                src.append(float(Decimal(text)))
    tgt = [float(r["premium"]) for r in _table(folder, "policy_tgt") if r["premium"] is not None]
    for r in got:
        values = sorted(src if r.side == "source" else tgt)
        n = len(values)
        assert r.premium in values
        ranks = [i + 1 for i, v in enumerate(values) if v == r.premium]
        assert min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def _policies(body):
    root = ET.fromstring(body)
    out = []
    for pol in root.iter("Policy"):
        nums = pol.findall("PolNumber")
        lobs = pol.findall("LineOfBusiness")
        num = (nums[-1].text or "").strip() if nums else None
        lob = (lobs[-1].text or "").strip() if lobs else None
        out.append((pol, nums, lobs, num, lob))
    return out, root


def test_null_profile(spark, folder):
    got = {(r.dataset, r.side, r.column_name): (r.rows, r.nulls, r.blanks, r.na_text)
           for r in checks.null_profile(spark, folder).collect()}
    for dataset, side, name in [("policy", "source", "policy_src"), ("policy", "target", "policy_tgt"),
                                ("survey", "source", "survey_src"), ("survey", "target", "survey_tgt")]:
        rows = _table(folder, name)
        for col in pq.read_schema(f"{folder}/{name}.parquet").names:
            vals = [r[col] for r in rows]
            text = [v for v in vals if isinstance(v, str)]
            want = (len(vals), sum(v is None for v in vals), sum(v.strip() == "" for v in text),
                    sum(v.strip(" ") == "NA" for v in text))
            assert got[(dataset, side, col)] == want, (dataset, side, col)


def test_column_profile(spark, folder):
    got = {(r.side, r.column_name): (r.distinct_values, r.min_value, r.max_value)
           for r in policy.column_profile(spark, folder).collect()}
    for side, name in (("source", "policy_src"), ("target", "policy_tgt")):
        rows = _table(folder, name)
        for col in pq.read_schema(f"{folder}/{name}.parquet").names:
            vals = [r[col] for r in rows if r[col] is not None]
            key = (lambda v: v.encode("utf-8")) if vals and isinstance(vals[0], str) else (lambda v: v)

            def text(v):
                if isinstance(v, str):
                    return v
                if hasattr(v, "hour"):
                    return v.strftime("%Y-%m-%d %H:%M:%S.%f")
                if hasattr(v, "isoformat"):
                    return v.isoformat()
                return str(v)
            want = (len(set(vals)), text(min(vals, key=key)) if vals else None, text(max(vals, key=key)) if vals else None)
            assert got[(side, col)] == want, (side, col)


def test_contract_cast_quarantine(spark, folder):
    pattern = re.compile(r"^[+-]?[0-9]{1,10}(\.[0-9]{1,2})?$")

    def date_ok(v):
        m = re.match(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", v)
        if not m:
            return False
        mo, d, y = map(int, m.groups())
        try:
            datetime.date(y, mo, d)
            return True
        except ValueError:
            return False
    want = Counter()
    for r in _table(folder, "policy_src"):
        bad = []
        if r["effective_date"] is not None and not date_ok(r["effective_date"]):
            bad.append("effective_date")
        if r["line_no"] is not None and not (-2 ** 31 <= r["line_no"] < 2 ** 31):
            bad.append("line_no")
        if r["premium"] is not None and not pattern.match(r["premium"].replace(",", "").strip(" ")):
            bad.append("premium")
        if bad:
            want[(r["pol_number"], r["line_no"], tuple(bad))] += 1
    got = Counter((r.pol_number, r.line_no, tuple(r.bad_columns)) for r in policy.contract_cast_quarantine(spark, folder).collect())
    assert got == want


def test_survey_distribution_drift(spark, folder):
    import math

    from parity.plans import survey
    src, tgt = _table(folder, "survey_src"), _table(folder, "survey_tgt")
    got = {r.column_name: r for r in survey.survey_distribution_drift(spark, folder).collect()}
    for col, r in got.items():
        cs, ct = Counter(row[col] for row in src), Counter(row[col] for row in tgt)
        values = set(cs) | set(ct)
        k, ns, nt = len(values), len(src), len(tgt)
        psi = 0.0
        for v in values:
            ps, pt = (cs[v] + 0.5) / (ns + 0.5 * k), (ct[v] + 0.5) / (nt + 0.5 * k)
            psi += (ps - pt) * math.log(ps / pt)
        assert abs(r.psi - psi) < 1e-9 and r.values == k and (r.source_rows, r.target_rows) == (ns, nt)


def test_keyed_value_diff_matches_changed_columns(spark, folder):
    changed = {(r.pol_number, r.line_no, c) for r in policy.keyed_row_diff(spark, folder).collect()
               if r.outcome == "changed" for c in r.changed_columns}
    rows = policy.keyed_value_diff(spark, folder).collect()
    assert {(r.pol_number, r.line_no, r.column_name) for r in rows} == changed
    assert len(rows) == len(changed)
    assert all(r.source_value != r.target_value for r in rows)


def _cause(name, s, t):
    """How one value changed, in words."""
    if name == "status":
        return f"status:{s or 'NULL'}->{t or 'NULL'}"
    if s is None or t is None:
        return f"{name}:{'set' if s is None else 'cleared'}"
    if name == "premium":
        return "premium:" + ("cent" if abs(t - s) <= Decimal("0.01") else "unit" if abs(t - s) <= 1 else "large")
    return f"{name}:{'case' if str(s).lower() == str(t).lower() else 'value'}"


def test_mismatch_cause_clusters(spark, folder):
    """Each changed line compared value by value; causes, their shares and their smallest keys."""
    latest = []
    for rows in _normalized(spark, folder):
        newest = defaultdict(lambda: (datetime.datetime.min, set()))
        for row in (dict(zip(NORMALIZED, r)) for r in rows):
            key, values = (row["pol_number"], row["line_no"]), tuple(row[c] for c in policy.COMPARED_COLUMNS)
            at, held = newest[key]
            if row["updated_at"] >= at:
                newest[key] = (row["updated_at"], {values} | (held if row["updated_at"] == at else set()))
        latest.append({k: v for k, (_, v) in newest.items() if k[0] is not None})
    causes = defaultdict(list)
    for key in latest[0].keys() & latest[1].keys():
        if len(latest[0][key]) == len(latest[1][key]) == 1 and latest[0][key] != latest[1][key]:
            (s,), (t,) = latest[0][key], latest[1][key]
            changed = sorted((c, a, b) for c, a, b in zip(policy.COMPARED_COLUMNS, s, t) if a != b)
            causes[", ".join(_cause(*c) for c in changed), tuple(c for c, _, _ in changed)].append(key)
    total = sum(map(len, causes.values()))
    got = {(r.cause, tuple(r.changed_columns)): (r["keys"], r.share, (r.example_pol_number, r.example_line_no)) for r in policy.mismatch_cause_clusters(spark, folder).collect()}
    assert total and got == {c: (len(keys), pytest.approx(len(keys) / total), min(keys)) for c, keys in causes.items()}
