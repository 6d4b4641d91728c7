"""Removing lines that repeat, or nearly repeat, an earlier line of any document.

An exact set-similarity join on the words of each line. Words are ordered by
rarity, so two lines whose word sets are similar enough must share one of
their few rarest words (the prefix). Only lines that meet there are compared,
and only if their lengths, the position of the shared word and a 64-bit parity
sketch of their words allow the similarity. What is left is verified on the
whole word sets.

Equal word sets are folded into one before the join. Lines that meet at a word
are first compared with the earliest line there, which settles the variants of
a common line without pairing them with each other; only lines still standing
look at every line they meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.words import let, spaced, unused, words
from parity.plans.tables import read_table, work_dir

#: Word counts are kept for this many hash ranges, whatever the size of the vocabulary.
RARITY_RANGES = 1 << 16
#: Frames of at most so many bytes (keys and lists of line numbers) are sent to every task; larger ones are shuffled.
MAX_SENT_BYTES = 32 << 20


def _rarity(docs: DataFrame, text: str) -> Column:
    """For each hash range, how often its words occur in all documents: four classes to every doubling."""
    counts = (docs.select(F.explode(words(F.col(text))).alias("word"))
              .groupBy(F.shiftrightunsigned(F.xxhash64("word"), 48).cast("int").alias("range")).count())
    found = {r["range"]: r["count"] for r in counts.collect()}  # at most RARITY_RANGES rows
    classes = (int(4 * math.log2(found.get(r, 0) + 1)) for r in range(RARITY_RANGES))
    return F.split(F.lit(",".join(map(str, classes))), ",").cast("array<bigint>")


def _tokens(tokens: Column, rarity: Column) -> Column:
    """The distinct words as ascending numbers: rarity first, then 47 bits of the hash."""
    low = F.lit((1 << 47) - 1)
    return F.sort_array(F.transform(
        F.array_distinct(F.transform(tokens, lambda w: F.xxhash64(w))),
        lambda h: F.shiftleft(F.get(rarity, F.shiftrightunsigned(h, 48).cast("int")), 47).bitwiseOR(h.bitwiseAND(low))))


def _parity(tokens: Column) -> Column:
    """64 bits, each the parity of the words that fall on it; sets differ in at least as many words as bits."""
    return F.aggregate(tokens, F.lit(0).cast("bigint"), lambda bits, t: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), t.bitwiseAND(F.lit(63)).cast("int"))))


def _sent(frame: DataFrame) -> DataFrame:
    """A stored frame of numbers and lists of numbers, marked to be sent to every task if it is small."""
    lists = [F.size(f"`{name}`") for name, kind in frame.dtypes if kind.startswith("array")]
    numbers = frame.agg(F.sum(sum(lists, F.lit(8)))).first()[0]  # a row takes up about as much as eight numbers
    return F.broadcast(frame) if 8 * (numbers or 0) <= MAX_SENT_BYTES else frame


def _later(a: str, b: str) -> Column:
    """Line ``b`` comes after line ``a``."""
    return (F.col(f"{b}doc") > F.col(f"{a}doc")) | ((F.col(f"{b}doc") == F.col(f"{a}doc")) & (F.col(f"{b}line") > F.col(f"{a}line")))


class _Lines:
    """The steps of the join over one set of documents; intermediate tables go to ``folder``."""

    def __init__(self, docs: DataFrame, key: str, text: str, percent: int, min_words: int, folder: str):
        self.docs, self.key, self.text, self.percent, self.min_words, self.folder = docs, key, text, percent, min_words, folder
        self.rarity = _rarity(docs, text)

    def _stored(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{self.folder}/{name}")
        return frame.sparkSession.read.parquet(f"{self.folder}/{name}")

    def _may_match(self, a: str, b: str) -> Column:
        """Sketch, length and position allow the similarity (in whole numbers, cheapest first)."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        differing = F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits")))
        behind = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
        return ((differing * (100 + self.percent) <= (100 - self.percent) * (n + m))
                & (100 * F.least(n, m) >= self.percent * F.greatest(n, m))
                & (behind * (100 + self.percent) >= self.percent * (n + m)))

    def sketches(self) -> DataFrame:
        """For each line of enough words: hash, size and parity bits of its word set, which identify it, and its prefix."""
        def sketch(t: Column) -> Column:
            n = F.size(t)
            return F.struct(F.xxhash64(t).alias("same"), n.alias("n"), _parity(t).alias("bits"),
                            F.slice(t, 1, F.floor(n * (100 - self.percent) / 100).cast("int") + 1).alias("prefix"))
        lines = self.docs.where(F.col(self.key).isNotNull()).select(
            F.col(self.key).alias("doc"), F.posexplode(F.split(spaced(F.col(self.text)), "\n")).alias("line", "text"))
        tokens = _tokens(F.array_remove(F.split("text", " "), ""), self.rarity)
        stored = self._stored(lines.select("doc", "line", let(tokens, sketch).alias("s"))
                              .select("doc", "line", "s.*"), "sketches")
        return stored.where(F.col("n") >= self.min_words)  # after storing: a filter before it would split every line twice

    def met(self, sets: DataFrame) -> DataFrame:
        """Where two or more sets share a prefix word: an entry for each of them, with the earliest and their number."""
        entries = sets.select("doc", "line", "n", "bits", F.posexplode("prefix").alias("pos", "word")).repartition("word")
        firsts = (entries.groupBy("word").agg(F.min(F.struct("doc", "line", "n", "pos", "bits")).alias("head"), F.count("*").alias("met"))
                  .where(F.col("met") > 1))
        return self._stored(entries.join(firsts, "word"), "met")

    def verified(self, pairs: DataFrame, name: str) -> DataFrame:
        """The later lines of those pairs whose whole word sets are similar enough."""
        pairs = self._stored(pairs.distinct(), f"{name}-pairs")
        wanted = (pairs.select("doc", "line").union(pairs.select(F.col("other_doc"), F.col("other_line"))).distinct()
                  .groupBy("doc").agg(F.collect_set("line").alias("wanted")))
        docs = self.docs.select(F.col(self.key).alias("doc"), F.split(self.text, "\n").alias("lines"))
        sets = (docs.join(_sent(self._stored(wanted, f"{name}-wanted")), "doc")
                .select("doc", F.explode("wanted").alias("line"), "lines")
                .select("doc", "line", _tokens(words(F.get("lines", F.col("line"))), self.rarity).alias("words")).dropDuplicates(["doc", "line"]))
        sets = self._stored(sets, f"{name}-sets")
        others = sets.select(F.col("doc").alias("other_doc"), F.col("line").alias("other_line"), F.col("words").alias("other_words"))
        both = pairs.join(sets, ["doc", "line"]).join(others, ["other_doc", "other_line"])
        shared = F.size(F.array_intersect("words", "other_words"))
        return self._stored(both.where(100 * shared >= self.percent * (F.size("words") + F.size("other_words") - shared))
                            .select("doc", "line").distinct(), name)

    def removed(self) -> DataFrame:
        """Every line (``doc``, ``line``) that repeats an earlier one."""
        sketches = self.sketches()
        identity = ["same", "bits", "n"]
        sets = self._stored(sketches.groupBy(*identity).agg(F.min(F.struct("doc", "line", "prefix")).alias("first"))
                            .select(*identity, "first.*"), "word-sets")
        firsts = sets.select(*identity, F.col("doc").alias("first_doc"), F.col("line").alias("first_line"))
        copies = sketches.select(*identity, "doc", "line").join(firsts, identity).where(_later("first_", "")).select("doc", "line")
        met = self.met(sets)
        later = met.where(_later("head.", "")).alias("b").where(self._may_match("head", "b"))
        settled = self.verified(later.select("doc", "line", F.col("head.doc").alias("other_doc"), F.col("head.line").alias("other_line")), "near-first")
        others = met.where((F.col("met") > 2) & (_later("head.", ""))).drop("head", "met")
        standing = others.join(_sent(settled), ["doc", "line"], "left_anti")
        pairs = standing.alias("b").join(others.alias("a"), F.col("a.word") == F.col("b.word")).where(
            self._may_match("a", "b") & _later("a.", "b."))
        near = self.verified(pairs.select("b.doc", "b.line", F.col("a.doc").alias("other_doc"), F.col("a.line").alias("other_line")), "near-others")
        return copies.union(settled).union(near)


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90, min_words: int = 1,
                          removed: str = "n_removed") -> DataFrame:
    """All rows with the repeated lines cut from ``text``, and how many were cut.

    Lines are ordered by document key and line number. A line goes if the
    Jaccard similarity of its distinct words with those of any earlier line,
    removed or not, is at least ``percent`` / 100. Lines of fewer than
    ``min_words`` distinct words always stay; by default these are the blank
    ones, which separate passages. Words are compared by 63 bits of their hashes.

    Null texts stay null. Documents without a key take no part and keep all
    lines. Rows with the same key count as one document: neither is later than
    the other, and both lose the same lines. An input column named like
    ``removed`` is replaced.
    """
    folder = work_dir(docs.sparkSession, "line-dedup")
    lines = _Lines(docs.select(key, text), key, text, percent, min_words, folder)
    cut = lines._stored(lines.removed().distinct().groupBy("doc").agg(F.collect_list("line").alias("cut")), "removed")
    cut_key, cut_lines = unused("cut doc", docs.columns), unused("cut lines", docs.columns)
    cut = _sent(cut.toDF(cut_key, cut_lines))
    rows = docs.drop(removed)
    kept = let(F.split(F.col(text), "\n"), lambda parts: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(cut_lines)), lambda i: F.get(parts, i)))
    joined = rows.join(cut, F.col(key) == F.col(cut_key), "left")
    return joined.select(*[F.when(F.col(cut_lines).isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text else F.col(c)
                           for c in rows.columns], F.coalesce(F.size(cut_lines), F.lit(0)).alias(removed))


def deduplicated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
