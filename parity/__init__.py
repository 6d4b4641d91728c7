"""parity: source-to-target reconciliation checks expressed as Spark DataFrame jobs.

A reconciliation compares a *source* dataset (what was extracted) with a
*target* dataset (what was loaded) and reports verdicts as tables:

* ``parity.operators`` holds the checks themselves (counts, duplicates,
  schemas, row differences, keyed comparisons, profiles, fingerprints).
* ``parity.sources`` reads datasets by format (CSV, XML, Parquet, workbooks).
* ``parity.functions`` holds reusable column expressions (text normalization,
  value parsing, row hashing, binding user SQL to a pair of datasets).
* ``parity.plans`` composes checks into the jobs a data team runs.
* ``parity.streaming`` holds the Structured Streaming variants.

Every check is a lazy DataFrame transformation; nothing collects dataset rows
to the driver except bounded control data (suite rows, schemas, previews).
"""

from parity.plans.pairs import count_and_compare, full_reconcile
from parity.results import RESULT_COLUMNS, RESULT_SCHEMA

__all__ = ["RESULT_COLUMNS", "RESULT_SCHEMA", "count_and_compare", "full_reconcile"]
