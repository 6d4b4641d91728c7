"""Proposing which source column corresponds to which target column.

Columns are compared by how often each value occurs in them (as text: trimmed,
lower-cased, dates and times cut to ISO dates). Columns that share one small
set of answers, such as yes and no, may also share its proportions. So a second
comparison counts each value together with that of an anchor: a column matched
by the first one that splits the rows into many groups.

Rows are folded to counts per column and value before the tables meet; only one
number for each pair of columns reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from parity.functions.text import parse_us_date


#: An anchor has at most so many values, which keeps the counts far smaller than the table.
MAX_ANCHOR_VALUES = 1000


def _canonical(text: Column) -> Column:
    """Never null for a text, and said so: else Spark would work it out a second time to test that."""
    time = "([ T][0-9:.]+)?$"
    day = F.substring_index(F.substring_index(text, " ", 1), "T", 1)
    return F.coalesce(F.when(~text.rlike("^[0-9]{1,4}[/-]"), F.lower(text))
                      .when(text.rlike(f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{time}"), F.substring(text, 1, 10))
                      .when(text.rlike(f"^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{time}"), F.coalesce(parse_us_date(day).cast("string"), day))
                      .otherwise(F.lower(text)), F.lit(""))


def _text(df: DataFrame, name: str) -> Column:
    value = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (TimestampType, TimestampNTZType)):
        value = value.cast("date")
    return F.trim(value.cast("string"))


def column_values(df: DataFrame, columns: list[str], anchor: str | None = None) -> DataFrame:
    """``column_name, v, with``: each value that a row holds, beside that of ``anchor``.

    Rows are split into values before these take their common form: one short
    expression for all columns is compiled, one for each of many columns is not.
    """
    beside = F.lit("") if anchor is None else F.when(F.col(f"`{anchor}`").isNull(), "").otherwise(_canonical(_text(df, anchor)))
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), _text(df, c).alias("text")) for c in columns])
    values = df.select(beside.alias("with"), F.inline(entries)).where(F.col("text").isNotNull())
    return values.select("column_name", _canonical(F.col("text")).alias("v"), "with")


def value_shares(df: DataFrame, anchor: str | None = None) -> DataFrame:
    """``column_name, v, with, share``: the part of all rows in which a column holds a value, beside each value of ``anchor``.

    NULL is no value of a column, but one of the anchor (written as empty text).
    """
    counts = column_values(df, df.columns, anchor).groupBy("column_name", "v", "with").count()
    return counts.select("column_name", "v", "with", (F.col("count") / F.lit(df.count())).alias("share"))


def filled_shares(df: DataFrame) -> dict[str, float]:
    """The part of all rows in which each column holds a value."""
    filled = df.agg(F.count(F.lit(1)), *[F.count(f"`{c}`") for c in df.columns]).collect()[0]
    return {c: n / max(filled[0], 1) for c, n in zip(df.columns, filled[1:])}


def column_similarities(source: DataFrame, target: DataFrame, anchor: tuple[str, str] | tuple[None, None] = (None, None)
                        ) -> dict[tuple[str, str], float]:
    """Weighted Jaccard similarity (0 to 1) of the value shares, for column pairs that share a value."""
    s, t = value_shares(source, anchor[0]), value_shares(target, anchor[1])
    filled_s, filled_t = filled_shares(source), filled_shares(target)
    shared = (s.select("v", "with", F.col("column_name").alias("s"), F.col("share").alias("s_share"))
              .join(t.select("v", "with", F.col("column_name").alias("t"), F.col("share").alias("t_share")), ["v", "with"])
              .groupBy("s", "t").agg(F.sum(F.least("s_share", "t_share")).alias("shared")))
    return {(r["s"], r["t"]): r["shared"] / (filled_s[r["s"]] + filled_t[r["t"]] - r["shared"]) for r in shared.collect()}


def _same_name(pair: tuple[str, str]) -> bool:
    return pair[0].lower() == pair[1].lower()


def _matched(similar: dict[tuple[str, str], float]) -> dict[str, str]:
    """Partners, the most similar pairs first; each column is given once."""
    partner: dict[str, str] = {}
    for s, t in sorted(similar, key=lambda pair: (-round(similar[pair], 9), not _same_name(pair), pair)):
        if s not in partner and t not in partner.values():
            partner[s] = t
    return partner


def _anchor(source: DataFrame, partner: dict[str, str]) -> tuple[str, str] | None:
    """The matched pair with the most values, up to ``MAX_ANCHOR_VALUES``."""
    if not partner:
        return None
    values = column_values(source, list(partner)).groupBy("column_name").agg(F.approx_count_distinct("v").alias("n")).collect()
    found = [(r["n"], r["column_name"]) for r in values if r["n"] <= MAX_ANCHOR_VALUES]
    return (max(found)[1], partner[max(found)[1]]) if found else None


def column_mapping(spark: SparkSession, source: DataFrame, target: DataFrame, dataset: str, threshold: float = 0.5) -> DataFrame:
    """Per source column, the target column whose values are distributed most alike.

    The most similar pairs are matched first, and each target column is given
    once; equal similarities go to columns of the same name. A source column
    that shares no value with a free target column has a NULL target and
    similarity 0.

    Columns: ``dataset, source_column, target_column, similarity, same_name,
    proposed`` (similarity at least ``threshold``).
    """
    similar = column_similarities(source, target)
    partner = _matched(similar)
    anchor = _anchor(source, {s: t for s, t in partner.items() if similar[s, t] >= threshold})
    if anchor:
        together = column_similarities(source, target, anchor)
        partner = _matched({pair: together.get(pair, 0.0) for pair in similar})
    rows = []
    for s in source.columns:
        t = partner.get(s)
        similarity = float(similar[s, t]) if t is not None else 0.0
        rows.append((dataset, s, t, similarity, t is not None and _same_name((s, t)), t is not None and similarity >= threshold))
    return spark.createDataFrame(rows, "dataset string, source_column string, target_column string, "
                                       "similarity double, same_name boolean, proposed boolean")
