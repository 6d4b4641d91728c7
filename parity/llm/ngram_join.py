"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Each document is the set of its n-grams, ordered from rare to frequent. Sets
that are similar enough share an n-gram among their first few (the prefix).
Documents with the same prefix and size behave alike in that filter, so they
are collapsed into one group: groups are matched through their prefixes, and
only pairs of groups that pass are expanded and verified on the whole sets.

How frequent an n-gram is, is first judged by the range its hash falls into.
N-grams that still open many sets are then counted exactly and moved to the end
of every set, and the pairs of what keeps meeting in one are split into blocks.

Copies with equal sets are folded first. As only the classes of linked
documents are wanted, every document is first compared with the one that has
most copies among those it meets. Pairs that are connected by then need no
look; the rest goes through the group pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.components import connected_components
from parity.llm.shingles import shingle_sets
from parity.llm.token_counts import slices
from parity.plans.tables import read_table, work_dir

#: N-gram counts are kept for this many hash ranges, whatever the size of the corpus.
RARITY_RANGES = 1 << 16
#: N-grams that open more groups than this are moved to the end of all sets: the most frequent ones, in a few turns.
HOT_GROUPS, MOST_HOT, TURNS = 5_000, 1_000_000, 3
#: Groups that meet in one n-gram are paired in blocks of about this size.
BLOCK = 4_096
#: 64-bit words of the parity sketch.
SKETCH = 4
#: Sets from this size on fill the sketch too well to tell them apart; pairs of them are also held against one of so many words.
LONG_SET, LONG_SKETCH = 500, 32
#: Document keys are sent to every task up to this number; more are shuffled.
MAX_SENT_KEYS = 1_000_000


def _map_texts(docs: DataFrame, schema: str, each: Callable[[Iterator[np.ndarray]], dict[str, list]], width: int) -> DataFrame:
    """Applies ``each`` to the n-gram sets of runs of (``doc``, ``text``) rows."""
    key_type = docs.schema["doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column(1)):
                columns = each(shingle_sets(part, width))
                keys = batch.column(0).slice(first, len(part))
                yield pa.RecordBatch.from_arrays([keys, *columns.values()], names=["doc", *columns])

    return docs.select("doc", "text").mapInArrow(run, f"doc {key_type}, {schema}")


def _identity(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


class _Join:
    """The steps of the join; intermediate tables go to ``folder``."""

    def __init__(self, docs: DataFrame, width: int, percent: int, folder: str):
        self.docs, self.width, self.percent, self.folder = docs, width, percent, folder
        self.places = self._rarity()
        self.hot = np.empty(0, np.int64), np.empty(0, np.int64)  # n-grams in ascending order, and how many groups each opened

    def _stored(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{self.folder}/{name}")
        return frame.sparkSession.read.parquet(f"{self.folder}/{name}")

    def _rarity(self) -> np.ndarray:
        """The place of each hash range by how many n-grams of all documents fall into it."""
        width = self.width

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(RARITY_RANGES, np.int64)
            for batch in batches:
                for _, part in slices(batch.column(0)):
                    for runs in shingle_sets(part, width):
                        np.add.at(counts, (runs >> np.uint64(48)).astype(np.int64), 1)
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["range", "n"])

        counts = np.zeros(RARITY_RANGES, np.int64)
        for r in self.docs.select("text").mapInArrow(count, "range bigint, n bigint").groupBy("range").agg(F.sum("n")).collect():
            counts[r[0]] = r[1]  # at most RARITY_RANGES rows
        places = np.empty(RARITY_RANGES, np.uint64)
        places[np.argsort(counts, kind="stable")] = np.arange(RARITY_RANGES, dtype=np.uint64)
        return places

    def _ordered(self) -> Callable[[np.ndarray], np.ndarray]:
        """Turns hashes into distinct numbers that ascend from rare to frequent."""
        places = self.places
        return lambda runs: np.unique(places[(runs >> np.uint64(48)).astype(np.int64)] << np.uint64(47)
                                      | (runs & np.uint64((1 << 47) - 1))).astype(np.int64)

    def _opening(self) -> Callable[[np.ndarray], tuple[np.ndarray, bytes]]:
        """Gives a set's prefix, hot n-grams last, and a digest of prefix and size."""
        (hot, opened), percent = self.hot, self.percent

        def opening(grams: np.ndarray) -> tuple[np.ndarray, bytes]:
            order = grams
            if len(hot):
                at = np.minimum(np.searchsorted(hot, grams), len(hot) - 1)
                order = grams[np.argsort(np.where(hot[at] == grams, opened[at], 0), kind="stable")]
            first = order[:len(grams) * (100 - percent) // 100 + 1]
            return first, hashlib.blake2b(first.tobytes() + len(grams).to_bytes(8, "big"), digest_size=16).digest()

        return opening

    def profiles(self) -> DataFrame:
        """Size, identity, sketch and prefix of every document's set."""
        ordered, opening = self._ordered(), self._opening()

        def each(sets: Iterator[np.ndarray]) -> dict[str, pa.Array]:
            n, same, bits, wide, head, prefix = [], [], [], [], [], []
            parity = lambda grams, words: np.packbits((np.bincount(grams & (64 * words - 1), minlength=64 * words) & 1).astype(np.uint8)).view(np.int64)
            for runs in sets:
                grams = ordered(runs)
                first, digest = opening(grams)
                n.append(len(grams))
                same.append(_identity(grams))
                head.append(digest)
                bits.append(parity(grams, SKETCH))
                wide.append(parity(grams, LONG_SKETCH) if len(grams) >= LONG_SET else None)
                prefix.append(first)
            return {"n": pa.array(n, pa.int64()), "same": pa.array(same, pa.binary()), "head": pa.array(head, pa.binary()),
                    "bits": pa.array(bits, pa.list_(pa.int64())),
                    "wide": pa.array(wide, pa.list_(pa.int64())), "prefix": pa.array(prefix, pa.list_(pa.int64()))}

        profiles = self._stored(_map_texts(self.docs, "n bigint, same binary, head binary, bits array<bigint>, wide array<bigint>, prefix array<bigint>",
                                       each, self.width), "profiles")
        self.long = profiles.where("wide is not null").dropDuplicates(["doc"])
        return profiles

    def _near(self, n: Column, m: Column, differing: Column) -> Column:
        """Sizes and a lower bound of the differing n-grams allow the similarity."""
        return ((differing * (100 + self.percent) <= (100 - self.percent) * (n + m))
                & (100 * F.least(n, m) >= self.percent * F.greatest(n, m)))

    def verified(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (``a``, ``b``) of documents whose whole sets are similar enough."""
        of = lambda side: self.long.select(F.col("doc").alias(side), F.col("n").alias(f"{side}_n"), F.col("wide").alias(f"{side}_wide"))
        differing = F.aggregate(F.zip_with("a_wide", "b_wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda all_, x: all_ + x)
        pairs = pairs.distinct().join(of("a"), "a", "left").join(of("b"), "b", "left").where(
            F.coalesce(self._near(F.col("a_n"), F.col("b_n"), differing), F.lit(True))).select("a", "b")
        pairs = self._stored(pairs, f"{name}-pairs")
        wanted = self._stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), f"{name}-wanted")
        wanted = F.broadcast(wanted) if wanted.count() <= MAX_SENT_KEYS else wanted
        ordered = self._ordered()
        sets = self._stored(_map_texts(self.docs.join(wanted, "doc"), "grams array<bigint>", lambda sets: {
            "grams": pa.array([ordered(runs) for runs in sets], pa.list_(pa.int64()))}, self.width).dropDuplicates(["doc"]), f"{name}-sets")
        both = (pairs.join(sets.select(F.col("doc").alias("a"), F.col("grams").alias("of_a")), "a")
                .join(sets.select(F.col("doc").alias("b"), F.col("grams").alias("of_b")), "b"))
        shared = F.size(F.array_intersect("of_a", "of_b"))
        return self._stored(both.where(100 * shared >= self.percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"), name)

    def _grouped(self, sets: DataFrame, turn: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Groups of sets with the same prefix and size, their members, and where groups meet in an n-gram."""
        ranges = range(SKETCH)
        sets = sets.select("rep", "same", "n", "head", "copies", "prefix", *[F.col("bits")[i].alias(f"bits{i}") for i in ranges])
        groups = self._stored(sets.groupBy("head").agg(
            F.min("rep").alias("group"), F.first("n").alias("n"), F.sum("copies").alias("weight"), F.first("prefix").alias("prefix"),
            F.max(F.struct("copies", "rep", *[f"bits{i}" for i in ranges])).alias("lead"),
            *[f(f"bits{i}").alias(f"{name}{i}") for i in ranges for name, f in (("all", F.bit_and), ("any", F.bit_or))]), f"groups-{turn}")
        members = self._stored(sets.drop("prefix", "copies", "same").join(groups.select("head", "group"), "head").drop("head"), f"members-{turn}")
        entries = groups.select("group", "n", "weight", F.posexplode("prefix").alias("pos", "gram")).repartition("gram")
        stars = entries.groupBy("gram").agg(F.max_by("group", "weight").alias("star"), F.max("weight").alias("heaviest"), F.count("*").alias("met"))
        return groups, members, self._stored(entries.drop("weight").join(stars.where("met > 1"), "gram"), f"met-{turn}")

    def _find_hot(self, met: DataFrame) -> bool:
        """Adds the n-grams that open too many groups to the hot ones; false if there are no new ones."""
        found = (met.where(F.col("met") > HOT_GROUPS).groupBy("gram").agg(F.first("met").alias("n"))
                 .orderBy(F.desc("n"), "gram").limit(MOST_HOT - len(self.hot[0])).toArrow())
        grams, opened = (found[c].to_numpy() for c in ("gram", "n"))
        new = ~np.isin(grams, self.hot[0])
        hot, opened = np.r_[self.hot[0], grams[new]], np.r_[self.hot[1], opened[new]]
        order = np.argsort(hot)
        self.hot = hot[order], opened[order]
        return bool(new.any())

    def _reopened(self, sets: DataFrame, members: DataFrame, met: DataFrame, turn: int) -> DataFrame:
        """The sets with new prefixes where a hot n-gram was in the old one; the others' don't change."""
        hot = met.where(F.col("met") > HOT_GROUPS).select("group").distinct()
        wanted = self._stored(members.join(hot, "group", "left_semi").select(F.col("rep").alias("doc")).distinct(), f"hot-{turn}")
        wanted = F.broadcast(wanted) if wanted.count() <= MAX_SENT_KEYS else wanted
        ordered, opening = self._ordered(), self._opening()

        def each(found: Iterator[np.ndarray]) -> dict[str, pa.Array]:
            grams = [ordered(runs) for runs in found]
            opened = [opening(g) for g in grams]
            return {"same": pa.array([_identity(g) for g in grams], pa.binary()), "new_head": pa.array([head for _, head in opened], pa.binary()),
                    "new_prefix": pa.array([prefix for prefix, _ in opened], pa.list_(pa.int64()))}

        fresh = (_map_texts(self.docs.join(wanted, "doc"), "same binary, new_head binary, new_prefix array<bigint>", each, self.width)
                 .withColumnRenamed("doc", "rep").dropDuplicates(["rep", "same"]))
        return self._stored(sets.join(fresh, ["rep", "same"], "left").withColumn("head", F.coalesce("new_head", "head"))
                            .withColumn("prefix", F.coalesce("new_prefix", "prefix")).drop("new_head", "new_prefix"), f"sets-{turn}")

    def links(self, sets: DataFrame) -> DataFrame:
        """Links between different sets that connect all similar ones."""
        ranges = range(SKETCH)
        groups, members, met = self._grouped(sets, 0)
        for turn in range(1, TURNS + 1):
            if not self._find_hot(met):
                break
            sets = self._reopened(sets, members, met, turn)
            groups, members, met = self._grouped(sets, turn)

        # every set against the most copied one of its own group, and of the groups it meets
        leads = groups.select(F.col("group").alias("star"), F.col("n").alias("m"), "lead")
        compared = met.select("group", "star").union(groups.select("group", "group")).distinct()
        differing = sum(F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"lead.bits{i}"))) for i in ranges)
        near = (compared.join(leads, "star").join(members, "group")
                .where((F.col("rep") != F.col("lead.rep")) & self._near(F.col("n"), F.col("m"), differing)))
        first = self.verified(near.select(F.greatest("rep", "lead.rep").alias("a"), F.least("rep", "lead.rep").alias("b")), "star-links")

        # then all groups that meet, unless the star links connect them already or two single sets have been compared
        found = self._stored(connected_components(first, f"{self.folder}/star-components"), "star-classes")
        placed = self._stored(members.join(found.withColumnRenamed("node", "rep"), "rep", "left")
                              .withColumn("component", F.coalesce("component", "rep")), "placed")
        whole = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        masks = groups.select("group", *[f"{x}{i}" for x in ("all", "any") for i in ranges]).join(whole, "group")
        blocks = F.ceil(F.col("met") / BLOCK).cast("int")
        dealt = (met.where("met > 2 or heaviest > 1").withColumn("block", F.pmod(F.xxhash64("group"), blocks).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                 .select("gram", "group", "n", "pos", "block", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column")))
        sides = self._stored(dealt.join(masks, "group"), "sides")
        sure = lambda i: F.expr(f"bit_count((a.all{i} & ~b.any{i}) | (b.all{i} & ~a.any{i}))")
        behind = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
        same_block = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.row") == F.col("b.row")) & (F.col("a.column") == F.col("b.column"))
        meeting = (sides.alias("a").join(sides.alias("b"), same_block).where(
            (F.col("a.group") < F.col("b.group")) & ((F.col("a.row") == F.col("a.column")) | (F.col("a.block") != F.col("b.block")))
            & ~((F.col("a.low") == F.col("b.high")) & (F.col("a.high") == F.col("b.low")))
            & self._near(F.col("a.n"), F.col("b.n"), sum(sure(i) for i in ranges))
            & (behind * (100 + self.percent) >= self.percent * (F.col("a.n") + F.col("b.n"))))
            .select(F.col("a.group").alias("x"), F.col("b.group").alias("y")).distinct())
        own = whole.where("low <> high").select(F.col("group").alias("x"), F.col("group").alias("y"))
        a, b = placed.alias("a"), placed.alias("b")
        differing = sum(F.bit_count(F.col(f"a.bits{i}").bitwiseXOR(F.col(f"b.bits{i}"))) for i in ranges)
        pairs = (meeting.union(own).join(a, F.col("x") == F.col("a.group"))
                 .join(b, (F.col("y") == F.col("b.group")) & (F.col("a.component") != F.col("b.component"))
                       & self._near(F.col("a.n"), F.col("b.n"), differing))
                 .select(F.greatest("a.rep", "b.rep").alias("a"), F.least("a.rep", "b.rep").alias("b")))
        return first.union(self.verified(pairs, "other-links"))

    def classes(self) -> DataFrame:
        profiles = self.profiles()
        sets = self._stored(profiles.where("n > 0 and doc is not null").groupBy("same").agg(
            F.min("doc").alias("rep"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("head").alias("head"),
            F.first("bits").alias("bits"), F.first("prefix").alias("prefix")), "sets")
        classes = connected_components(self.links(sets), f"{self.folder}/components")
        named = self._stored(sets.select("same", "rep").join(classes.withColumnRenamed("node", "rep"), "rep", "left")
                             .select("same", F.coalesce("component", "rep").alias("component")), "classes")
        return profiles.select("doc", "n", "same").join(named, "same", "left").select(
            "doc", "n", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc")).alias("component"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc``, its number of n-grams ``n``, and its ``component``.

    Two documents are linked if the Jaccard similarity of their distinct runs
    of ``width`` words is at least ``percent`` / 100; the component is the
    smallest key reachable over links. Words are runs of anything but ASCII
    white space, with A-Z lowered. Shorter texts are one run; null texts and
    those without words have none and are linked with nothing. Repeated rows
    are each returned; of rows that share a key but not their text, one text
    counts. Rows without a key are returned without a component unless their
    text equals another's. N-grams are compared by 63 bits of
    their hashes.
    """
    named = docs.select(docs[key].alias("doc"), docs[text].cast("string").alias("text"))
    return _Join(named, width, percent, work_dir(docs.sparkSession, "ngram-join")).classes()


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those similar to one with a smaller key, directly or through others."""
    kept = similar_documents(docs, key, text, width, percent).where(F.col("doc").eqNullSafe(F.col("component"))).select(F.col("doc").alias("kept key")).distinct()
    return docs.join(kept, docs[key].eqNullSafe(kept["kept key"]), "left_semi")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near copies among all documents: trigrams of words, similarity 0.9."""
    found = similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
