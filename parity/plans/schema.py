"""Schema jobs over the catalog of the project's dataset pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parity.operators import schemas
from parity.operators.drafts import contract_rows, draft_contract
from parity.plans.tables import read_table, work_dir
from parity.sources.xmltext import policy_elements


def _pairs(spark: SparkSession, tables_dir: str, names: dict[str, tuple[str, str]]):
    return {d: (read_table(spark, tables_dir, s), read_table(spark, tables_dir, t)) for d, (s, t) in names.items()}


PAIRS = {"policy": ("policy_src", "policy_tgt"), "survey": ("survey_src", "survey_tgt")}


def schema_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level column of the policy, survey and sheet pairs."""
    names = dict(PAIRS, sheets=("suite_cases", "contract_cells"))
    return schemas.schema_catalog(spark, _pairs(spark, tables_dir, names))


def column_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column counts of the policy and survey pairs, and of parsed XML
    policies against the policy source."""
    pairs = _pairs(spark, tables_dir, PAIRS)
    xml = policy_elements(read_table(spark, tables_dir, "policy_xml"))
    pairs["xml_policy"] = (xml, read_table(spark, tables_dir, "policy_src"))
    return schemas.column_count_check(schemas.schema_catalog(spark, pairs))


def schema_equality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict schema equality of the policy and survey pairs and of policy_tgt with itself."""
    pairs = _pairs(spark, tables_dir, dict(PAIRS, policy_self=("policy_tgt", "policy_tgt")))
    return schemas.schema_equality_check(schemas.schema_catalog(spark, pairs, full=True))


def column_name_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names (ignoring case) found on one side only."""
    return schemas.column_name_diff(schemas.schema_catalog(spark, _pairs(spark, tables_dir, PAIRS)))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column difference classified as dropped, added, case_changed,
    retyped, moved or nullability."""
    return schemas.schema_drift_report(schemas.schema_catalog(spark, _pairs(spark, tables_dir, PAIRS)))


def contract_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All contract sheets as one table of declared column types."""
    return schemas.contract_table(read_table(spark, tables_dir, "contract_cells"))




def contract_draft(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Drafts contracts for the policy and survey extracts, which come as text, from their values.

    The draft is written to ``path`` (by default a new folder) as contract
    sheets, one for each table, that :func:`parity.operators.schemas.contract_table` reads.
    """
    path, extracts = path or work_dir(spark, "contract-draft"), ["policy_src", "survey_src"]
    drafts = [draft_contract(read_table(spark, tables_dir, name), name) for name in extracts]
    draft = reduce(DataFrame.unionByName, drafts)
    draft.write.parquet(f"{path}/draft")
    draft = spark.read.parquet(f"{path}/draft")
    contract_rows(draft).write.parquet(f"{path}/contract_cells")
    return draft
