"""Mixing documents to target weights along a tree, such as domain, language and source.

Every node of the tree has a weight among its siblings. The token budget flows
from the root to the leaves in proportion to the weights, but no node gets
more than its leaves can give when each is read ``max_epochs`` times. What a
node can't use goes to its siblings first; only what all children of a node
together can't use reaches that node's own siblings.

A leaf then reads its documents in a random order, drawn anew for each epoch
from the seed, until its share is reached: some whole epochs and a prefix of
the next. The prefix ends at a cut in the order of the hashes, which is found
from token sums per hash range, so no leaf has to be sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parity.plans.tables import read_table

#: Stands for null in a level of the tree.
UNKNOWN = "(unknown)"
#: Ranges of the random order; only the range that holds a leaf's cut is sorted.
RANGES = 4096
#: Leaves whose cuts are sent to every task; beyond it they are joined by shuffling.
MAX_SENT_LEAVES = 100_000


def _node(levels: Sequence[str], depth: int) -> Column:
    """A node's path, one JSON list, as ``weights`` names it too."""
    return F.to_json(F.array(*[F.col(c) for c in levels[:depth]]))


def _weight(levels: Sequence[str], depth: int, weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight given to the node at ``depth``, 1 for nodes without one."""
    weight = F.lit(1.0)
    for path, value in weights.items():
        if len(path) == depth:
            same = F.lit(True)
            for level, name in zip(levels, path, strict=False):
                same = same & ((F.col(level) == name) | F.lit(name == "*"))
            weight = F.when(same, F.lit(float(value))).otherwise(weight)
    return weight


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Splits ``budget`` of each parent among its children by ``weight``, none above its ``room``.

    In order of room per weight, a child is full while the level that would be
    reached by filling it fits the budget; the others share the rest.
    """
    family = Window.partitionBy(*parent)
    order = family.orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf"))), "node")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("room").over(before), F.lit(0.0))
    return (nodes
            .withColumn("full", (F.col("weight") > 0) & (
                filled * F.col("weight") + F.col("room") * F.sum("weight").over(after) <= F.col("budget") * F.col("weight")))
            .withColumn("left", F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(family), F.lit(0.0)))
            .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(family))
            .withColumn("budget", F.when(F.col("full"), F.col("room"))
                        .when(F.col("weight") > 0, F.greatest(F.lit(0.0), F.col("left") * F.col("weight") / F.col("open")))
                        .otherwise(F.lit(0.0)))
            .drop("full", "left", "open", "weight", "room"))


def leaf_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
                 budget: float | None, max_epochs: int) -> DataFrame:
    """Tokens that each leaf is to give. ``supply`` has a row for each leaf, with its ``tokens``.

    ``budget`` is the whole mixture's size; by default that of one epoch over all leaves.
    """
    leaves = supply.withColumn("room", F.col("tokens") * float(max_epochs))
    total = leaves.agg(F.sum("room").alias("room"), F.sum("tokens").cast("double").alias("tokens"))
    wanted = F.col("tokens") if budget is None else F.lit(float(budget))
    shares = total.select(F.least(wanted, F.col("room")).alias("budget"), F.lit("[]").alias("parent"))
    for depth in range(1, len(levels) + 1):
        nodes = (leaves.withColumn("parent", _node(levels, depth - 1) if depth > 1 else F.lit("[]"))
                 .groupBy("parent", *levels[:depth]).agg(F.sum("room").alias("room"))
                 .withColumn("node", _node(levels, depth)).withColumn("weight", _weight(levels, depth, weights)))
        shares = _share_out(nodes.join(shares, "parent"), ["parent"])
        if depth < len(levels):
            shares = shares.select("budget", F.col("node").alias("parent"))
    return shares.select(*levels, "budget")


def mix_documents(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float], tokens: Column,
                  key: str = "doc_id", budget: float | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, once for each epoch they are read in, with the column ``epoch``.

    ``levels`` names the tree's levels from the top, each with the expression
    that places a document in it; null is a node of its own. ``weights`` maps
    paths of names to weights among siblings, ``*`` standing for any name; the
    default is 1, and 0 leaves a node out. ``tokens`` is a document's size;
    documents of size 0 or null count nothing and come with the whole epochs
    and prefixes around them. A prefix holds the documents that begin before
    the leaf's share is reached. Rows with equal keys stay together. An empty
    table gives an empty mixture. An input column named ``epoch`` is replaced.
    """
    names = [f"level {i}" for i in range(len(levels))]
    placed = docs.select(
        *[F.coalesce(c.cast("string"), F.lit(UNKNOWN)).alias(n) for n, c in zip(names, levels.values(), strict=True)],
        F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("bigint").alias("size"),
        docs[key].cast("string").alias("row key"),
        F.struct(*[docs[c] for c in docs.columns if c != "epoch"]).alias("row"))
    supply = placed.groupBy(*names).agg(F.sum("size").alias("tokens")).checkpoint()
    leaves = (supply.join(leaf_budgets(supply, names, weights, budget, max_epochs), names)
              .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(F.lit(0)).cast("int"))
              .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
              .select(*names, "epochs", "rest").checkpoint())
    sent = (lambda df: F.broadcast(df)) if leaves.count() <= MAX_SENT_LEAVES else (lambda df: df)

    def ordered(frame: DataFrame) -> DataFrame:
        """Each row's place in the random order of its leaf's last epoch."""
        return (frame.withColumn("place", F.xxhash64(F.lit(seed), "epochs", "row key"))
                .withColumn("range", F.floor(F.col("place") / (2.0**64 / RANGES)).cast("int")))

    narrow = ordered(placed.drop("row").join(sent(leaves), names))
    ranges = narrow.groupBy(*names, "range", "rest").agg(F.sum("size").alias("size"))
    so_far = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    holding = (ranges.withColumn("before", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
               .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
               .select(*names, F.col("range").alias("cut range"), "before").checkpoint())
    inside = narrow.join(sent(holding), names).where(F.col("range") == F.col("cut range"))
    in_range = Window.partitionBy(*names).orderBy("place", "row key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = inside.groupBy(*names, "place", "row key", "before", "rest").agg(F.sum("size").alias("size"))
    cuts = (keyed.withColumn("upto", F.col("before") + F.sum("size").over(in_range))
            .where(F.col("upto") - F.col("size") < F.col("rest"))
            .groupBy(*names).agg(F.max(F.struct("place", "row key")).alias("cut")))
    leaves = leaves.join(cuts, names, "left").checkpoint()
    taken = ordered(placed.join(sent(leaves), names)).withColumn(
        "times", F.col("epochs") + F.when(F.struct("place", "row key") <= F.col("cut"), F.lit(1)).otherwise(F.lit(0)))
    return taken.where(F.col("times") > 0).select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")).select("row.*", "epoch")


#: Shares of the languages, within every domain; others get 1 part in 100.
LANGUAGE_WEIGHTS = {("*", "*"): 1, ("*", "en"): 55, ("*", "de"): 15, ("*", "fr"): 15, ("*", "es"): 15}


def mixed(docs: DataFrame) -> DataFrame:
    """Documents mixed by source family, language and source; a token is taken as four bytes.

    The family is a source's name without its number. Within a language all
    sources weigh the same, so a source with a large share of the documents
    doesn't dominate. No document is read more than twice.
    """
    levels = {"domain": F.regexp_replace(docs["source"], r"\d+$", ""), "lang": docs["lang"], "source": docs["source"]}
    return mix_documents(docs, levels, LANGUAGE_WEIGHTS, F.ceil(F.octet_length(docs["text"]) / 4), max_epochs=2)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the training mixture, a row for each epoch that reads them."""
    return mixed(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "lang", "source", F.ceil(F.octet_length("text") / 4).alias("tokens"), "epoch")
