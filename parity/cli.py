"""Command line: run a reconciliation suite and store its results.

    python -m parity suite --tables /data/tables --results /data/results --run-id 2026-06-01
    python -m parity suite --tables /data/tables --workbook suite.xlsx --contracts contracts.xlsx ...
    python -m parity files --workbook /inbox/suite.xlsx --results /data/results --run-id 2026-06-01

The suite comes from a table (``<tables>/suite_cases.parquet``) or from a
workbook (sheet ``Sheet1``, header in row 1, run flag in the first column);
contracts from ``<tables>/contract_cells.parquet`` or a workbook with one
sheet per contract. Case paths name datasets: Parquet tables under
``--tables``, CSV folders under ``--csv-root`` and XML folders under
``--xml-root``. Check rows are stored partitioned by run; the process exits
with status 0 when no case failed or errored, else 1.

With ``files`` the cases name real files, and Schema cases their own contract
workbook; verdicts are stored together with their evidence.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from parity.plans import suite as suite_plan
from parity.plans.delivery import run_files
from parity.plans.tables import read_table
from parity.sources.files import DatasetLocator
from parity.sources.workbooks import workbook_scan


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parity", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("suite", help="run a suite of reconciliation cases")
    run.add_argument("--tables", required=True, help="folder of Parquet tables named by the cases")
    run.add_argument("--csv-root", help="folder holding one CSV folder per dataset")
    run.add_argument("--xml-root", help="folder holding one XML folder per dataset")
    run.add_argument("--workbook", help="suite workbook (.xlsx); default: <tables>/suite_cases.parquet")
    run.add_argument("--contracts", help="contract workbook (.xlsx); default: <tables>/contract_cells.parquet")
    run.add_argument("--results", help="results table folder (partitioned by run)")
    run.add_argument("--run-id", default="latest", help="run identifier for the stored results")
    run.add_argument("--evidence", action="store_true", help="also print bounded evidence previews")
    files = sub.add_parser("files", help="run a suite whose cases name real files")
    files.add_argument("--workbook", required=True, help="suite workbook (.xlsx)")
    files.add_argument("--results", required=True, help="results table folder (partitioned by run)")
    files.add_argument("--run-id", default="latest", help="run identifier for the stored results")
    return parser


def run_suite_command(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the suite described by ``args``; returns the suite verdict."""
    if args.workbook:
        suite = suite_plan.suite_from_sheet_rows(workbook_scan(spark, args.workbook))
    else:
        suite = read_table(spark, args.tables, "suite_cases")
    if args.contracts:
        cells = suite_plan.contract_cells_from_sheet_rows(workbook_scan(spark, args.contracts, header_sheets=()))
    else:
        cells = read_table(spark, args.tables, "contract_cells")
    roots = {"parquet": args.tables}
    if args.csv_root:
        roots["csv"] = args.csv_root
    if args.xml_root:
        roots["xml"] = args.xml_root
    run = suite_plan.run_suite(spark, suite, DatasetLocator(roots), cells, evidence=args.evidence)
    if args.results:
        suite_plan.write_results(run.checks, args.results, args.run_id)
    run.verdicts.orderBy("row_no").show(run.verdicts.count(), truncate=False)
    if run.evidence is not None:
        run.evidence.orderBy("case_name", "rank").show(run.evidence.count(), truncate=False)
    summary = suite_plan.suite_summary(run.verdicts)
    summary.show()
    return bool(summary.select(F.col("ok")).collect()[0][0])


def run_files_command(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the delivered suite described by ``args``; returns the suite verdict."""
    stored = run_files(spark, args.workbook, args.results, args.run_id)
    stored.drop("preview").orderBy("row_no").show(stored.count(), truncate=False)
    return suite_plan.suite_summary(stored).first()["ok"]


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv``, run the command and return the process exit status."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("parity").getOrCreate()
    ok = run_suite_command(spark, args) if args.command == "suite" else run_files_command(spark, args)
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main())
