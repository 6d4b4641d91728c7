"""Row comparisons: bag differences, type alignment, and the compare verdict.

A bag difference is computed as one aggregation over both sides stacked
with a +1/-1 sign: every distinct row gets ``m - n`` in a single shuffle on
the row's columns, with map-side partial aggregation, so a row repeated in a
third of the table is folded before it is shuffled. Counting the difference
never materializes rows. Emitting the surplus rows replicates each distinct
row ``m - n`` times; distinct rows with very many surplus copies are first
split into chunks that are spread over tasks, so no single task has to emit
an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, NumericType, StringType
from pyspark.sql.window import Window

from parity.functions.columns import q
from parity.results import zero_verdict

_SIGN = "__parity_sign"
_SURPLUS = SURPLUS = "__parity_surplus"
_CHUNK = "__parity_chunk"

# Surplus copies of one distinct row that a single task may emit in place.
REPLICATION_CHUNK = 100_000


def _comparable(df: DataFrame) -> DataFrame:
    """Map columns as their entries sorted by key (maps cannot be grouped on)."""
    return df.select(*[F.array_sort(F.map_entries(q(f.name))).alias(f.name) if isinstance(f.dataType, MapType)
                       else q(f.name) for f in df.schema.fields])


def _restore_maps(df: DataFrame, like: DataFrame) -> DataFrame:
    maps = {f.name for f in like.schema.fields if isinstance(f.dataType, MapType)}
    if not maps:
        return df
    return df.select(*[F.map_from_entries(q(c)).alias(c) if c in maps else q(c) for c in df.columns])


def signed_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per distinct row (under the source's column names): ``__parity_surplus = m - n``,
    the source copies minus the target copies.

    NULL equals NULL, NaN equals NaN and -0.0 equals 0.0 (Spark normalizes
    grouping keys); map columns compare by their sorted entries. A dataset
    compared with itself is read once, as each row cancels itself out.
    """
    cols = source.columns
    if source.sameSemantics(target):
        stacked = _comparable(source).withColumn(_SIGN, F.lit(0))
    else:
        stacked = _comparable(source).withColumn(_SIGN, F.lit(1)).unionByName(
            _comparable(target.toDF(*cols)).withColumn(_SIGN, F.lit(-1)))
    # Grouping columns use the names of the source side; NULLs group together.
    return stacked.groupBy(*[q(c) for c in cols]).agg(F.sum(_SIGN).alias(_SURPLUS))


def _whole_as_text(c: Column) -> Column:
    """A number as text, whole ones that fit a bigint without decimals."""
    number = c.cast("double")
    whole = (number == F.floor(number)) & (number >= -2.0**63) & (number < 2.0**63)
    return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def _need_exact_text(a: DataType, b: DataType) -> bool:
    """Whether widening the two types to double would round large whole numbers."""
    return {a.typeName(), b.typeName()} in ({"long", "double"}, {"long", "float"})


def bag_difference_size(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row ``n``: the number of rows of ``source`` minus ``target`` as bags; bigint and double compare by value."""
    if target.columns != source.columns:
        target = target.toDF(*source.columns)
    exact = {s.name for s, t in zip(source.schema, target.schema) if _need_exact_text(s.dataType, t.dataType)}
    if exact:
        source, target = (df.select(*[_whole_as_text(q(c)).alias(c) if c in exact else q(c) for c in df.columns]) for df in (source, target))
    counts = signed_counts(source, target)
    return counts.agg(F.coalesce(F.sum(F.greatest(F.col(_SURPLUS), F.lit(0))), F.lit(0))
                      .cast("bigint").alias("n"))


def replicate(df: DataFrame, count_col: str, chunk: int = REPLICATION_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (rows with counts below 1 vanish).

    Rows needing more than ``chunk`` copies are split into chunks that are
    hash-spread across tasks before expansion.
    """
    cols = [c for c in df.columns if c != count_col]
    sel = [q(c) for c in cols]
    n = F.col(count_col)
    small = df.where((n > 0) & (n <= chunk))
    small = small.select(*sel, F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias(_CHUNK))
    large = df.where(n > chunk)
    pieces = large.select(
        *sel,
        F.explode(F.sequence(F.lit(0).cast("bigint"), ((n - 1) / chunk).cast("bigint"))).alias(_CHUNK),
        n.alias(count_col),
    )
    pieces = pieces.withColumn(
        "__parity_copies",
        F.least(F.lit(chunk).cast("bigint"), F.col(count_col) - F.col(_CHUNK) * chunk),
    )
    pieces = pieces.repartition(F.xxhash64(*sel, F.col(_CHUNK)))
    large = pieces.select(*sel, F.explode(F.array_repeat(F.lit(0), F.col("__parity_copies").cast("int")))
                          .alias(_CHUNK))
    return small.unionByName(large).drop(_CHUNK)


def missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source minus target as bags, with columns matched by position.

    A row found ``m`` times in the source and ``n`` times in the target comes
    out ``max(m - n, 0)`` times under the source's names. NULL equals NULL.
    Rows only in the target do not matter; swap the arguments for them.
    """
    counts = signed_counts(source, target)
    return _restore_maps(replicate(counts.where(F.col(_SURPLUS) > 0), _SURPLUS), source)


def table_compare_check(source: DataFrame, target: DataFrame, name: str = "pair",
                        detail: str | None = None) -> DataFrame:
    """PASS when every source row is found in the target, counting repeats.

    ``diff_count`` is the size of source minus target as bags; extra target
    rows alone pass.
    """
    return zero_verdict(bag_difference_size(source, target), name, "table_compare", detail)


def _is_string(t: DataType) -> bool:
    return isinstance(t, StringType)


def align_by_position(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Make two frames comparable position by position.

    Where exactly one side of a position is text, the other side is compared
    as its text (integers plainly, decimals with their scale, dates
    ``yyyy-MM-dd``). Numeric pairs are widened by Spark's own rules and
    compare by value. Both results carry the source's column names. The
    third value lists, in words, every coercion made.
    """
    s_fields, t_fields = source.schema.fields, target.schema.fields
    if len(s_fields) != len(t_fields):
        raise ValueError(f"cannot compare {len(s_fields)} source columns with {len(t_fields)} target columns")
    s_cols, t_cols, notes = [], [], []
    for i, (sf, tf) in enumerate(zip(s_fields, t_fields), start=1):
        sc, tc = F.col(f"`{sf.name}`"), F.col(f"`{tf.name}`")
        st, tt = sf.dataType, tf.dataType
        if st == tt:
            pass
        elif _is_string(st) and not _is_string(tt):
            tc = tc.cast("string")
            notes.append(f"{i}:{sf.name}: target {tt.simpleString()} compared as text")
        elif _is_string(tt) and not _is_string(st):
            sc = sc.cast("string")
            notes.append(f"{i}:{sf.name}: source {st.simpleString()} compared as text")
        elif _need_exact_text(st, tt):
            # widening to double would round large integers, so both are compared as exact text
            sc, tc = _whole_as_text(sc), _whole_as_text(tc)
            notes.append(f"{i}:{sf.name}: {st.simpleString()} and {tt.simpleString()} compared by value")
        elif isinstance(st, NumericType) and isinstance(tt, NumericType):
            notes.append(f"{i}:{sf.name}: {st.simpleString()} and {tt.simpleString()} compared by value")
        else:
            notes.append(f"{i}:{sf.name}: {st.simpleString()} against {tt.simpleString()} left to Spark's widening")
        s_cols.append(sc.alias(sf.name))
        t_cols.append(tc.alias(sf.name))
    return source.select(*s_cols), target.select(*t_cols), notes


def aligned_missing_rows(source: DataFrame, target: DataFrame) -> tuple[DataFrame, list[str]]:
    """:func:`missing_rows` after :func:`align_by_position`; also returns the coercions."""
    s, t, notes = align_by_position(source, target)
    return missing_rows(s, t), notes


def aligned_compare_check(source: DataFrame, target: DataFrame, name: str = "pair") -> DataFrame:
    """:func:`table_compare_check` over all columns by position, after type alignment.

    ``detail`` names every coerced column.
    """
    s, t, notes = align_by_position(source, target)
    return table_compare_check(s, t, name, "; ".join(notes) or None)


def evidence_sample(df: DataFrame, rows: int = 20, width: int = 5,
                    columns: list[str] | None = None) -> DataFrame:
    """Deterministic bounded preview of a discrepancy set.

    The first ``width`` columns (or ``columns``) of the ``rows`` rows that
    sort first ascending on them, NULLs first, repeats kept, with a 1-based
    ``rank``. Spark plans this as a distributed top-k (each task keeps its
    best ``rows``), not a full sort.
    """
    cols = columns if columns is not None else df.columns[:width]
    order = [F.col(f"`{c}`").asc_nulls_first() for c in cols]
    top = df.select(*[F.col(f"`{c}`") for c in cols]).orderBy(*order).limit(rows)
    # The top-k result holds at most `rows` rows, so a single-partition rank is bounded.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *[F.col(f"`{c}`") for c in cols])


def difference_evidence(source: DataFrame, target: DataFrame, rows: int = 20, width: int = 5) -> DataFrame:
    """:func:`evidence_sample` of ``source`` minus ``target`` without emitting the whole difference.

    The first ``rows`` rows of the bag difference in sort order lie among the
    first ``rows`` *distinct* surplus rows, so a top-k runs over the signed
    counts and only those few rows are replicated (at most ``rows`` copies
    each) before the final ranking.
    """
    counts = signed_counts(source, target).where(F.col(_SURPLUS) > 0)
    cols = source.columns[:width]
    order = [q(c).asc_nulls_first() for c in cols]
    top = counts.orderBy(*order).limit(rows)
    capped = top.withColumn(_SURPLUS, F.least(F.col(_SURPLUS), F.lit(rows)))
    expanded = _restore_maps(replicate(capped, _SURPLUS), source)
    return evidence_sample(expanded, rows=rows, width=width)
