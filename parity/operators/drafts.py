"""Drafting contracts: the declared types that fit every value of a table delivered as text.

A value fits several types, and a column the types that all its values fit. These sets
are bits, and their intersection is an aggregate, so one pass over a table settles all
its columns at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parity.functions.columns import q
from parity.functions.text import parse_us_date

#: Types a text can fit, first the one to declare, and their bits.
TYPES = {"bigint": 1, "decimal": 2, "date": 4, "timestamp": 8}
MAX_DIGITS = 38


def is_missing(text: Column) -> Column:
    """NULL, blank, or the text NA."""
    return text.isNull() | F.trim(text).isin("", "NA")


def _summary(name: str) -> Column:
    """What a text column's values have in common: fitting types, digits before and after the point, missing values, length."""
    text = F.trim(q(name))
    number = F.replace(text, F.lit(","), F.lit(""))
    # no leading zero before another digit: such values are codes
    numeric = number.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$")
    whole = numeric & ~F.contains(number, F.lit(".")) & number.try_cast("bigint").isNotNull()
    time = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$")
    moment = F.when(time, F.try_to_timestamp(text, F.lit("M/d/yyyy H:mm")).isNotNull())
    bits = (F.when(whole, TYPES["bigint"] | TYPES["decimal"]).when(numeric, TYPES["decimal"])
            .when(parse_us_date(text).isNotNull(), TYPES["date"]).when(moment, TYPES["timestamp"]).otherwise(0))
    given, digits = ~is_missing(q(name)), F.replace(number, F.lit("-"), F.lit(""))
    before, after = F.length(F.substring_index(digits, ".", 1)), F.when(F.contains(digits, F.lit(".")), F.length(F.substring_index(digits, ".", -1))).otherwise(0)
    return F.struct(F.bit_and(F.when(given, bits)).alias("types"), F.max(F.when(given & numeric, before)).alias("before"), F.max(F.when(given & numeric, after)).alias("after"),
                    (F.count_if(~given) == 0).alias("required"), F.max(F.when(given, F.length(q(name)))).cast("bigint").alias("max_length"))


def draft_contract(table: DataFrame, dataset: str) -> DataFrame:
    """One row for each column: ``dataset, ordinal, column_name, declared_type, required, max_length``.

    Text columns get the first of bigint, decimal, date (``M/d/yyyy``) and
    timestamp (``M/d/yyyy H:mm``) that all values fit, else string; missing
    values fit anything. Other columns keep their type.
    """
    rows = []
    for i, f in enumerate(table.schema.fields, 1):
        if isinstance(f.dataType, StringType):
            rows.append((i, f, _summary(f.name)))
        else:
            none = F.lit(None).cast("int")
            rows.append((i, f, F.struct(none.alias("types"), none.alias("before"), none.alias("after"), (F.count_if(q(f.name).isNull()) == 0).alias("required"),
                                        none.cast("bigint").alias("max_length"))))
    found = table.agg(F.array(*[F.struct(F.lit(i).cast("bigint").alias("ordinal"), F.lit(f.name).alias("column_name"),
                                         F.lit(None if isinstance(f.dataType, StringType) else f.dataType.simpleString()).alias("kept"), summary.alias("s"))
                                for i, f, summary in rows]).alias("columns")).select(F.explode("columns").alias("c")).select("c.ordinal", "c.column_name", "c.kept", "c.s.*")
    precision, fits = F.col("before") + F.col("after"), lambda name: F.col("types").bitwiseAND(F.lit(TYPES[name])) != 0
    declared = (F.when(F.col("kept").isNotNull(), F.col("kept")).when(fits("bigint"), "bigint")
                .when(fits("decimal") & (precision <= MAX_DIGITS), F.format_string("decimal(%d,%d)", precision, F.col("after")))
                .when(fits("date"), "date").when(fits("timestamp"), "timestamp").otherwise("string"))
    return found.select(F.lit(dataset).alias("dataset"), "ordinal", "column_name", declared.alias("declared_type"), "required", "max_length")


def contract_rows(draft: DataFrame) -> DataFrame:
    """A draft as the cells of contract sheets, as :func:`parity.operators.schemas.contract_table` reads them."""
    return draft.select(F.col("dataset").alias("sheet"), F.col("ordinal").alias("row_no"), F.col("column_name").alias("cell_a"), F.col("declared_type").alias("cell_b"))
