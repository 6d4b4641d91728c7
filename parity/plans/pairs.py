"""Reconciliation of any source/target pair: the two-check flagship verdict
(:func:`count_and_compare`) and the standard five-check verdict
(:func:`full_reconcile`)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parity.operators.counts import duplicate_count_check, row_count_check
from parity.operators.rows import aligned_compare_check, table_compare_check
from parity.operators.schemas import column_count_check, schema_catalog, schema_equality_check
from parity.results import union_all


def count_and_compare(source: DataFrame, target: DataFrame, name: str) -> DataFrame:
    """Did every source row reach the target unchanged?

    Two verdict rows: ``row_count`` (all rows, repeats included) and
    ``table_compare`` (source minus target as bags over all columns; extra
    target rows alone pass).
    """
    return union_all([
        row_count_check(source, target, name),
        table_compare_check(source, target, name),
    ])


def full_reconcile(source: DataFrame, target: DataFrame, name: str, keys: list[str] | None = None) -> DataFrame:
    """The standard verdict of a pair, five rows:

    ``row_count``; ``duplicate_count`` (groups of ``keys``, or of whole rows);
    ``column_count``; ``schema_equality``; and ``table_compare`` over all
    columns by position, where a text column meets a typed one the typed side
    is compared as text (``detail`` names every coercion).
    """
    spark = source.sparkSession
    catalog = schema_catalog(spark, {name: (source, target)})
    return union_all([
        row_count_check(source, target, name),
        duplicate_count_check(source, target, name, keys=keys),
        column_count_check(catalog),
        schema_equality_check(catalog),
        aligned_compare_check(source, target, name),
    ])
