"""How text filters interact: what each one removes at any place in the order.

Every document gets a mask of the filters that it fails. Documents with the
same mask behave alike in every order of the filters, so the number of
documents for each mask answers all questions: what a filter removes at its
place, what earlier filters had removed already, and what it alone catches.

Most filters read a single text. Whether a text repeats an earlier document
depends on the whole table, and comparing all texts would move all of them. So
a counting Bloom filter goes first: every text falls on three cells of a block,
tasks count their own texts' cells, and the counts are added up. A text with a
cell to itself is unique. Only the others are grouped by their full text.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.words import let, words
from parity.plans.tables import read_table, work_dir

#: Texts for each block of 64 cells; about one unique text in 200 then shares all its cells with others.
TEXTS_PER_BLOCK = 4
#: Cells that a text falls on.
CELLS = 3
#: Blocks sent to every task (16 bytes each); with more, rows and blocks are joined by shuffling.
MAX_SENT_BLOCKS = 4_000_000


def _placed(texts: DataFrame, blocks: int) -> DataFrame:
    """Adds the ``hash`` of each ``text``, its ``block``, and its cells there as numbers (``cells``) and as ``bits``."""
    mixed = F.xxhash64(F.lit("cells"), F.col("hash"))
    cells = F.array_distinct(F.array(*[F.shiftrightunsigned(mixed, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(CELLS)]))
    bits = F.aggregate("cells", F.lit(0).cast("bigint"), lambda all_, cell: all_.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), cell)))
    return (texts.withColumn("hash", F.xxhash64("text")).withColumn("block", F.pmod("hash", F.lit(blocks)))
            .withColumn("cells", cells).withColumn("bits", bits))


def shared_cells(placed: DataFrame) -> DataFrame:
    """The cells on which two or more rows fall: one row for each ``block``, with a bit for each such cell (``shared``)."""
    counts = placed.select("block", F.explode("cells").alias("cell")).groupBy("block", "cell").agg(F.count("*").alias("n"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("cell"))
    return counts.where("n > 1").groupBy("block").agg(F.bit_or(bit).alias("shared"))


def with_later_copies(documents: DataFrame) -> DataFrame:
    """Adds ``copy``: whether a document with a smaller ``id`` has the same ``text``.

    ``documents`` has the columns ``id`` and ``text`` (not null) and others,
    which stay; ``text`` goes. Rows without an id are no copies and have none,
    and rows that share an id are no copies of each other.
    """
    spark = documents.sparkSession
    with_id = F.col("id").isNotNull()
    placed = _placed(documents, max(1, documents.count() // TEXTS_PER_BLOCK))
    store = work_dir(spark, "shared-cells")
    shared_cells(placed.where(with_id)).write.parquet(store)
    blocks = spark.read.parquet(store)
    fits = blocks.count() <= MAX_SENT_BLOCKS
    repeats = F.coalesce(F.col("bits").bitwiseAND(F.col("shared")) == F.col("bits"), F.lit(False))

    # Where each text has to travel to its block, its digest goes instead.
    texts = placed.select("id", "hash", "block", "bits", (F.col("text") if fits else F.sha2("text", 256)).alias("text"))
    blocks = F.broadcast(blocks) if fits else blocks
    firsts = (texts.where(with_id).join(blocks, "block").where(repeats).groupBy("text", "hash").agg(F.min("id").alias("id"))
              .select("id", "hash", F.lit(True).alias("first")))
    others = [c for c in documents.columns if c != "text"]
    rows = placed.select(*others, "hash", "block", "bits").join(blocks, "block", "left").select(*others, "hash", (repeats & with_id).alias("repeats"))
    return rows.join(firsts, ["id", "hash"], "left").select(*others, (F.col("repeats") & F.col("first").isNull()).alias("copy"))


def mask_counts(flagged: DataFrame, filters: list[str], losses: list[str]) -> DataFrame:
    """Documents (``n``) and losses for each ``part`` and ``mask``, in which bit i stands for failing ``filters[i]``."""
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    return flagged.groupBy("part", mask.alias("mask")).agg(F.count("*").alias("n"), *[F.count_if(F.col(c)).alias(c) for c in losses])


def order_report(counts: DataFrame, filters: list[str], losses: list[str]) -> DataFrame:
    """What each filter does in every order of the filters, from :func:`mask_counts`.

    ``filters`` are names of one character. One row for each ``part``,
    ``filter_order`` and ``step``: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail its filter, but were removed
    before), ``unique_fails`` (they fail no other filter), what the removed
    ones mean for each of ``losses``, and ``shapley``, the number that its
    filter removes summed over all orders.
    """
    orders = ["".join(o) for o in permutations(filters)]
    rows = counts.select("*", F.explode(F.lit(orders)).alias("filter_order")).select("*", F.explode(F.lit(list(range(1, len(filters) + 1)))).alias("step"))

    def bits(names: Column) -> Column:
        return sum((F.when(F.contains(names, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))

    rows = (rows.withColumn("own", bits(F.substring("filter_order", F.col("step"), F.lit(1))))
            .withColumn("before", bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))))
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0))
    # a document is removed by the first filter that it fails: each of k filters is first in one order of k
    share = F.col("n") * F.lit(factorial(len(filters))) / F.bit_count("mask")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"), *[total(fails & ~gone, c).alias(c) for c in losses],
        F.sum(F.when(fails, share.cast("bigint")).otherwise(0)).alias("shapley"))


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a single text: A under 200 words, B fewer than half of the words distinct, C over 3 % capitals, D markup characters."""
    counts = let(words(text), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))
    return {"counts": counts,
            "A": F.col("counts.words") < 200,
            "B": 100 * F.col("counts.distinct") < 50 * F.col("counts.words"),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audits the filters of :func:`text_failures` and E, exact copies of earlier documents, for each language.

    ``documents`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; other columns don't matter. Null
    texts count as empty, and so does a null language. Documents without a
    label are neither good nor toxic; of several labels, any counts. An empty
    table gives no rows.
    """
    rows = documents.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    for name, value in text_failures(F.col("text")).items():
        rows = rows.withColumn(name, value)
    flagged = with_later_copies(rows.drop("counts")).withColumnRenamed("copy", "E")
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    filters, losses = list("ABCDE"), ["good_lost", "toxic_lost"]
    return order_report(mask_counts(flagged.join(known, "id", "left"), filters, losses), filters, losses)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from ``documents`` in every order, and which good and toxic documents go with it."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
