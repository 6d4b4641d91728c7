"""Schema checks, run as joins and aggregates over a catalog of columns.

A *catalog* has one row per top-level column of every dataset pair:
``dataset, side, ordinal, column_name, data_type, base_type, nullable``
(plus ``type_name``, the base type in Spark's long naming: ``integer``,
``long``, ``decimal``..., and the field's ``metadata`` as JSON). It is built from the frames' schemas alone, so no
data row is read. All checks then run as one Spark query over every dataset
at once instead of one driver-side comparison per pair.

A *contract* has one row per declared column of a sheet:
``dataset, ordinal, column_name, declared_type, base_type``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parity.results import FAIL, PASS

CATALOG_SCHEMA = (
    "dataset string, side string, ordinal bigint, column_name string, data_type string, "
    "base_type string, nullable boolean, type_name string, metadata string"
)
CATALOG_COLUMNS = ["dataset", "side", "ordinal", "column_name", "data_type", "base_type", "nullable"]

# Short SQL type names and the long names Spark's type classes use.
LONG_TYPE_NAMES = {"int": "integer", "bigint": "long", "smallint": "short", "tinyint": "byte"}


def _base(data_type: str) -> str:
    for sep in ("(", "<"):
        data_type = data_type.split(sep, 1)[0]
    return data_type


def schema_rows(dataset: str, side: str, schema: StructType) -> list[tuple]:
    """Catalog rows of one side's top-level fields, in order."""
    rows = []
    for i, field in enumerate(schema.fields, start=1):
        data_type = field.dataType.simpleString()
        base = _base(data_type)
        rows.append((dataset, side, i, field.name, data_type, base, field.nullable,
                     LONG_TYPE_NAMES.get(base, base), json.dumps(field.metadata, sort_keys=True)))
    return rows


def schema_catalog(spark: SparkSession, pairs: dict[str, tuple[DataFrame, DataFrame]],
                   full: bool = False) -> DataFrame:
    """Catalog of every top-level column of each pair's source and target."""
    rows: list[tuple] = []
    for dataset, (source, target) in pairs.items():
        if source is not None:
            rows += schema_rows(dataset, "source", source.schema)
        if target is not None:
            rows += schema_rows(dataset, "target", target.schema)
    catalog = spark.createDataFrame(rows, CATALOG_SCHEMA)
    return catalog if full else catalog.select(*CATALOG_COLUMNS)


def _side(catalog: DataFrame, side: str, prefix: str) -> DataFrame:
    """One side of the catalog with every column prefixed (``s_``/``t_``)."""
    return catalog.where(F.col("side") == side).select(
        *[F.col(c).alias(prefix + c) for c in catalog.columns if c != "side"])


def _datasets(catalog: DataFrame) -> DataFrame:
    return catalog.select("dataset").distinct()


def column_count_check(catalog: DataFrame) -> DataFrame:
    """Per dataset: PASS when both sides have as many top-level columns.

    Names are listed in ``detail`` but not compared.
    """
    by = catalog.groupBy("dataset").agg(
        F.count_if(F.col("side") == "source").cast("bigint").alias("s"),
        F.count_if(F.col("side") == "target").cast("bigint").alias("t"),
        F.array_sort(F.collect_list(F.when(F.col("side") == "source",
                                           F.struct("ordinal", "column_name")))).alias("sn"),
        F.array_sort(F.collect_list(F.when(F.col("side") == "target",
                                           F.struct("ordinal", "column_name")))).alias("tn"),
    )
    detail = F.concat(F.lit("source: "), F.array_join(F.col("sn.column_name"), ", "),
                      F.lit(" | target: "), F.array_join(F.col("tn.column_name"), ", "))
    return by.select(
        F.col("dataset").alias("case_name"),
        F.lit("column_count").alias("check_name"),
        F.when(F.col("s") == F.col("t"), PASS).otherwise(FAIL).alias("status"),
        F.col("s").alias("source_value"), F.col("t").alias("target_value"),
        (F.col("s") - F.col("t")).alias("diff_count"),
        detail.alias("detail"),
    )


def schema_equality_check(catalog: DataFrame) -> DataFrame:
    """Strict schema equality per dataset: same fields, order, exact names,
    full types and nullability, and metadata if the catalog is a full one.

    ``diff_count`` counts positions, up to the longer list, that differ in any
    of these; a position present on one side only differs.
    """
    s = _side(catalog, "source", "s_")
    t = _side(catalog, "target", "t_")
    joined = s.join(t, (F.col("s_dataset") == F.col("t_dataset")) & (F.col("s_ordinal") == F.col("t_ordinal")),
                    "full_outer")
    same_metadata = F.col("s_metadata").eqNullSafe(F.col("t_metadata")) if "metadata" in catalog.columns else F.lit(True)
    joined = joined.select(
        F.coalesce("s_dataset", "t_dataset").alias("dataset"),
        F.col("s_ordinal"), F.col("t_ordinal"),
        (F.col("s_column_name").eqNullSafe(F.col("t_column_name"))
         & F.col("s_data_type").eqNullSafe(F.col("t_data_type"))
         & F.col("s_nullable").eqNullSafe(F.col("t_nullable")) & same_metadata
         & F.col("s_ordinal").isNotNull() & F.col("t_ordinal").isNotNull()).alias("same"),
        F.coalesce(F.col("s_ordinal"), F.col("t_ordinal")).alias("ordinal"),
    )
    by = joined.groupBy("dataset").agg(
        F.count("s_ordinal").cast("bigint").alias("s"),
        F.count("t_ordinal").cast("bigint").alias("t"),
        F.count_if(~F.col("same")).cast("bigint").alias("n"),
        F.sort_array(F.collect_list(F.when(~F.col("same"), F.col("ordinal")))).alias("bad"),
    )
    detail = F.when(F.col("n") > 0, F.concat(F.lit("differing positions: "),
                                              F.array_join(F.col("bad").cast("array<string>"), ", ")))
    return by.select(
        F.col("dataset").alias("case_name"),
        F.lit("schema_equality").alias("check_name"),
        F.when(F.col("n") == 0, PASS).otherwise(FAIL).alias("status"),
        F.col("s").alias("source_value"), F.col("t").alias("target_value"),
        F.col("n").alias("diff_count"),
        detail.alias("detail"),
    )


def column_name_diff(catalog: DataFrame) -> DataFrame:
    """Lower-cased column names present on exactly one side of each dataset."""
    names = catalog.select("dataset", "side", F.lower("column_name").alias("column_name")).distinct()
    s = names.where(F.col("side") == "source").drop("side")
    t = names.where(F.col("side") == "target").drop("side")
    only_s = s.join(t, ["dataset", "column_name"], "left_anti").withColumn("only_in", F.lit("source"))
    only_t = t.join(s, ["dataset", "column_name"], "left_anti").withColumn("only_in", F.lit("target"))
    return only_s.unionByName(only_t)


def schema_drift_report(catalog: DataFrame) -> DataFrame:
    """Classify every column that is not identical on both sides.

    Columns match by exact name; names left unmatched that are equal
    ignoring case match as ``case_changed``. Unmatched source columns are
    ``dropped`` and unmatched target columns ``added``; exact matches report
    the first of ``retyped``, ``moved``, ``nullability``.
    """
    s = _side(catalog, "source", "s_")
    t = _side(catalog, "target", "t_")
    exact = s.join(t, (F.col("s_dataset") == F.col("t_dataset"))
                   & (F.col("s_column_name") == F.col("t_column_name")), "full_outer")
    exact = exact.select(F.coalesce("s_dataset", "t_dataset").alias("dataset"),
                         *[c for c in exact.columns if c not in ("s_dataset", "t_dataset")])
    matched = exact.where(F.col("s_ordinal").isNotNull() & F.col("t_ordinal").isNotNull())
    change = (F.when(F.col("s_data_type") != F.col("t_data_type"), "retyped")
              .when(F.col("s_ordinal") != F.col("t_ordinal"), "moved")
              .when(F.col("s_nullable") != F.col("t_nullable"), "nullability"))
    matched = matched.select("dataset", F.col("s_column_name").alias("column_name"), change.alias("change"),
                             F.col("s_data_type").alias("source_type"), F.col("t_data_type").alias("target_type"))
    matched = matched.where(F.col("change").isNotNull())

    s_left = exact.where(F.col("t_ordinal").isNull()).select("dataset", *[c for c in exact.columns if c.startswith("s_")])
    t_left = exact.where(F.col("s_ordinal").isNull()).select("dataset", *[c for c in exact.columns if c.startswith("t_")])
    s_left = s_left.withColumn("lname", F.lower("s_column_name"))
    t_left = t_left.withColumn("lname", F.lower("t_column_name"))
    loose = s_left.join(t_left, ["dataset", "lname"], "full_outer")
    kind = (F.when(F.col("s_column_name").isNotNull() & F.col("t_column_name").isNotNull(), "case_changed")
            .when(F.col("s_column_name").isNotNull(), "dropped")
            .otherwise("added"))
    loose = loose.select("dataset", F.coalesce("s_column_name", "t_column_name").alias("column_name"),
                         kind.alias("change"),
                         F.col("s_data_type").alias("source_type"), F.col("t_data_type").alias("target_type"))
    return matched.unionByName(loose)


# ---------------------------------------------------------------- contracts

def normalize_type_name(c) -> F.Column:
    """Base type of declared type text: cut at the first '(' or '<', trimmed,
    lower-cased, a trailing 'type' removed, then short SQL names mapped to
    Spark's long names."""
    cut = F.lower(F.trim(F.regexp_extract(c, r"^([^(<]*)", 1)))
    cut = F.regexp_replace(cut, "type$", "")
    expr = None
    for short, long_name in DECLARED_TYPE_ALIASES.items():
        expr = F.when(cut == short, long_name) if expr is None else expr.when(cut == short, long_name)
    return expr.otherwise(cut)


# Declared type words and the Spark type names they stand for.
DECLARED_TYPE_ALIASES = {
    "int": "integer",
    "bigint": "long",
    "smallint": "short",
    "tinyint": "byte",
    "varchar": "string",
    "char": "string",
    "numeric": "decimal",
    "timestampntz": "timestamp_ntz",
}


def contract_table(cells: DataFrame) -> DataFrame:
    """All contract sheets as one table of declared column types.

    ``cell_a`` is the column name and ``cell_b`` the declared type. Blank names
    are dropped. For a name repeated within a sheet the row with the greatest
    ``row_no`` wins, and ``ordinal`` is the name's first ``row_no``.
    """
    named = cells.where(F.col("cell_a").isNotNull() & (F.trim("cell_a") != ""))
    by = named.groupBy(F.col("sheet").alias("dataset"), F.col("cell_a").alias("column_name")).agg(
        F.min("row_no").cast("bigint").alias("ordinal"),
        F.max_by("cell_b", "row_no").alias("declared_type"),
    )
    return by.select("dataset", "ordinal", "column_name", "declared_type",
                     normalize_type_name(F.col("declared_type")).alias("base_type"))


def _targets(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("side") == "target")


def contract_type_check(contract: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each contract column looked up in its target by exact (case-sensitive)
    name: MATCH when the base types agree, MISMATCH when not, MISSING when the
    target has no column of that name. Only datasets present in the catalog
    are checked."""
    targets = _targets(catalog).select("dataset", "column_name", F.col("type_name").alias("actual"))
    known = _targets(catalog).select("dataset").distinct()
    c = contract.join(known, "dataset", "left_semi")
    joined = c.join(targets, ["dataset", "column_name"], "left")
    outcome = (F.when(F.col("actual").isNull(), "MISSING")
               .when(F.col("actual") == F.col("base_type"), "MATCH")
               .otherwise("MISMATCH"))
    return joined.select("dataset", "column_name", F.col("base_type").alias("expected"), "actual",
                         outcome.alias("outcome"))


def contract_width_check(contract: DataFrame, catalog: DataFrame) -> DataFrame:
    """PASS when a contract declares as many distinct names as its target has columns."""
    declared = contract.groupBy("dataset").agg(F.count_distinct("column_name").cast("bigint").alias("s"))
    actual = _targets(catalog).groupBy("dataset").agg(F.count(F.lit(1)).cast("bigint").alias("t"))
    joined = actual.join(declared, "dataset", "left").fillna({"s": 0})
    return joined.select(
        F.col("dataset").alias("case_name"),
        F.lit("contract_width").alias("check_name"),
        F.when(F.col("s") == F.col("t"), PASS).otherwise(FAIL).alias("status"),
        F.col("s").alias("source_value"), F.col("t").alias("target_value"),
        (F.col("s") - F.col("t")).alias("diff_count"),
        F.lit(None).cast("string").alias("detail"),
    )


def contract_coverage_report(contract: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per contract, the target's columns whose exact name it does not declare.

    Targets without a contract are left out.
    """
    targets = _targets(catalog).select("dataset", "column_name", "ordinal", "data_type")
    targets = targets.join(contract.select("dataset").distinct(), "dataset", "left_semi")
    return targets.join(contract.select("dataset", "column_name"), ["dataset", "column_name"], "left_anti")
