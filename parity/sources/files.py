"""Dataset readers by format: CSV, XML and Parquet.

Format names ignore case; an unknown format is an error, never an empty
table. CSV keeps Spark's PERMISSIVE mode, so a malformed line is kept with
NULLs rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.sources.xmltext import POLICY_SCHEMA

FORMATS = ("csv", "xml", "parquet")


def csv_scan(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """Comma-separated files with a header row; types inferred unless ``schema`` is given."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.options(**options).csv(path)


def xml_scan(spark: SparkSession, path: str, row_tag: str = "Policy", schema=POLICY_SCHEMA,
             **options) -> DataFrame:
    """One row per ``row_tag`` element (at any depth), projected to ``schema``.

    Files are found at any depth under ``path`` (folder names are not read
    as partition columns). Spark reads one XML file per task, so
    parallelism comes from the number of files.
    """
    reader = spark.read.format("xml").option("rowTag", row_tag).option("recursiveFileLookup", True)
    return reader.schema(schema).options(**options).load(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files; filters and column selection reach the scan."""
    return spark.read.parquet(path)


def load_side(spark: SparkSession, fmt: str | None, path: str | None, **options) -> DataFrame:
    """Load one side of a pair by its own ``(format, path)``."""
    if path is None or not str(path).strip():
        raise ValueError("no path given")
    kind = (fmt or "").strip().lower()
    if kind == "csv":
        return csv_scan(spark, path, **options)
    if kind == "xml":
        return xml_scan(spark, path, **options)
    if kind == "parquet":
        return parquet_scan(spark, path)
    raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")


def load_pair(spark: SparkSession, source_spec: tuple[str, str], target_spec: tuple[str, str]
              ) -> tuple[DataFrame, DataFrame]:
    """Load a source and a target, each by its own ``(format, path)``."""
    return load_side(spark, *source_spec), load_side(spark, *target_spec)


class DatasetLocator:
    """Maps a dataset name and format to a path.

    A suite names datasets rather than paths; the locator says where each
    format's copies live: an explicit ``paths[(format, name)]``, else
    ``<root of format>/<name>`` (for Parquet, ``<root>/<name>.parquet``).
    """

    def __init__(self, roots: dict[str, str], paths: dict[tuple[str, str], str] | None = None):
        self.roots = {k.lower(): v.rstrip("/") for k, v in roots.items()}
        self.paths = {(f.lower(), n): p for (f, n), p in (paths or {}).items()}

    def path(self, fmt: str | None, name: str) -> str:
        kind = (fmt or "").strip().lower()
        if kind not in FORMATS:
            raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")
        if (kind, name) in self.paths:
            return self.paths[(kind, name)]
        if kind not in self.roots:
            raise ValueError(f"no {kind} copies are available")
        root = self.roots[kind]
        return f"{root}/{name}.parquet" if kind == "parquet" else f"{root}/{name}"

    def load(self, spark: SparkSession, fmt: str | None, name: str | None) -> DataFrame:
        if name is None or not str(name).strip():
            raise ValueError("no path given")
        return load_side(spark, fmt, self.path(fmt, name))


class PathLocator:
    """Takes the paths that cases give as they are: each names the files to read."""

    def load(self, spark: SparkSession, fmt: str | None, path: str | None) -> DataFrame:
        return load_side(spark, fmt, path)
