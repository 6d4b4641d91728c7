"""Each job against its reference SQL, on the regular tables and on the odd ones
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from parity.plans import checks, policy, schema, survey
from parity.plans.tables import read_table
from parity.streaming import late
from tests.conftest import  tables_dir


def late_rows(spark, folder):
    return late.late_rows(read_table(spark, folder, "policy_src"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return tables_dir(request.param)


def test_incremental_run_remembers_its_window(spark):
    import tempfile
    from datetime import datetime

    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    folder = tables_dir("sf0.001")
    assert policy.next_window_start(spark, state) is None
    policy.incremental_window_reconcile(spark, folder, (datetime(2026, 6, 1), datetime(2026, 7, 1)), state)
    policy.incremental_window_reconcile(spark, folder, (datetime(2026, 7, 1), datetime(2026, 8, 1)), state)
    assert policy.next_window_start(spark, state) == datetime(2026, 8, 1)


def test_type_alignment_notes_name_the_coerced_column(spark):
    notes = survey.type_alignment_notes(spark, tables_dir("sf0.001"))
    assert notes == ["28:newcol: target int compared as text"]
