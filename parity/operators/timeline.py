"""What came last before a moment, and what comes next, for each key.

A key may hold a large share of all rows, so its rows aren't put in order in one
task. They are split by day. A day only needs to know what earlier days end with,
and that is one row, which joins the day's rows before they are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY, _CARRIED = "__parity_day", "__parity_carried"


def with_neighbour(rows: DataFrame, key: str | list[str], time: str, value: str, into: str, turn: str | None = None, after: bool = False) -> DataFrame:
    """Adds ``into``: the ``value`` of the nearest earlier row of the key that has one (with ``after``, the nearest later one).

    The key may be several columns. Rows of one time are ordered by ``turn``.
    Rows to look something up for have a null ``value``. The rows' own values don't
    count for themselves.
    """
    keys = [key] if isinstance(key, str) else key
    order = [time] if turn is None else [time, turn]
    rows = rows.withColumn(_DAY, F.to_date(time))
    nearest = (F.min_by if after else F.max_by)(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    directed = lambda names: [F.col(n).desc() if after else F.col(n).asc() for n in names]
    earlier = Window.partitionBy(*keys).orderBy(*directed([_DAY])).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, _DAY).agg(nearest.alias(value)).withColumn(value, F.last(value, ignorenulls=True).over(earlier))
    carried = days.where(F.col(value).isNotNull()).withColumn(_CARRIED, F.lit(0))
    before = Window.partitionBy(*keys, _DAY).orderBy(_CARRIED, *directed(order)).rowsBetween(Window.unboundedPreceding, -1)
    together = rows.withColumn(_CARRIED, F.lit(1)).unionByName(carried, allowMissingColumns=True)
    return together.withColumn(into, F.last(value, ignorenulls=True).over(before)).where(F.col(_CARRIED) == 1).drop(_DAY, _CARRIED)


def with_running_total(rows: DataFrame, key: str, time: str, amount: str, into: str) -> DataFrame:
    """Adds ``into``: the sum of ``amount`` over the key's rows up to this one; times are unique within a key."""
    rows = rows.withColumn(_DAY, F.to_date(time))
    earlier = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, _DAY).agg(F.sum(amount).alias(amount)).withColumn(amount, F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
    together = rows.withColumn(_CARRIED, F.lit(1)).unionByName(days.withColumn(_CARRIED, F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(key, _DAY).orderBy(_CARRIED, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return together.withColumn(into, F.sum(amount).over(so_far)).where(F.col(_CARRIED) == 1).drop(_DAY, _CARRIED)


def spans(covers: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Where no row, and where several rows of a key hold at once: ``key, problem, span_from, span_to, most_rows``.

    A row holds from ``start`` up to, not including, ``end``; a null end is
    never. ``gap`` spans lie between the key's first and last covered moment.
    ``overlap`` spans run on where the number of rows changes.
    """
    change = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"))))
    moments = (covers.where(F.col(end).isNull() | (F.col(end) > F.col(start))).select(F.col(key).alias("key"), change.alias("c")).select("key", "c.*").where("at is not null")
               .groupBy("key", "at").agg(F.sum("change").alias("change")).where("change <> 0"))
    held = with_running_total(moments, "key", "at", "change", "rows").withColumn("before", F.expr("rows - change"))

    gaps = with_neighbour(held, "key", "at", "at", "next", after=True).where("rows = 0 and next is not null")
    gaps = gaps.select("key", F.lit("gap").alias("problem"), F.col("at").alias("span_from"), F.col("next").alias("span_to"), F.lit(0).cast("bigint").alias("most_rows"))
    several = held.where("rows > 1 or before > 1").withColumn("begins", F.expr("case when before < 2 then at end"))
    several = with_neighbour(several, "key", "at", "begins", "began").groupBy("key", F.coalesce("begins", "began").alias("span_from")).agg(
        F.max(F.expr("case when rows < 2 then at end")).alias("span_to"), F.max("rows").alias("most_rows"))
    return gaps.unionByName(several.withColumn("problem", F.lit("overlap")))


def same_values(a: Column, b: Column, names: list[str]) -> Column:
    """Whether two structs agree in all named fields; null equals null."""
    equal = F.lit(True)
    for name in names:
        equal = equal & a[name].eqNullSafe(b[name])
    return equal
