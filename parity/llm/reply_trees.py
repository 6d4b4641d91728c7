"""Chat formatting: one training conversation for each chosen path of a reply tree.

A message may have several replies, so a discussion is a tree and a
conversation is a path from its root to a leaf. Self-joins find the paths: the
first links each message to its parent, and every further one doubles the
reach, so that a thread of 1,000 messages takes ten. Only identifiers and scores take
part in them; texts join the chosen paths at the end.

A formatted turn is ``<turn:role>text</turn>``. In roles and texts, ``&`` and
``<`` become ``&amp;`` and ``&lt;``, so no text can open or close a turn, and
reading turns them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.plans.tables import work_dir

OPEN, CLOSE = "<turn:", "</turn>"
#: Parts into which the branches of a tree are dealt before its best ones are chosen.
RANK_PARTS = 64


def _reaches(messages: DataFrame, folder: str) -> list[DataFrame]:
    """For each power of two, how far a message sees towards its root.

    Frame k has for each ``node`` its ancestor 2**k steps above (``up``, null
    past the root), and the number (``steps``) and ``total`` score of the
    messages from it to below that ancestor. The last frame reaches every root;
    messages whose parents form a circle never do.
    """
    spark = messages.sparkSession

    def stored(frame: DataFrame, k: int) -> DataFrame:
        frame.write.parquet(f"{folder}/{k}")
        return spark.read.parquet(f"{folder}/{k}")

    known = messages.select(F.col("node").alias("up"))
    first = messages.select("node", F.col("parent").alias("up"), "score").join(known.withColumn("found", F.lit(True)), "up", "left")
    reaches = [stored(first.select("node", F.when(F.col("found"), F.col("up")).alias("up"), F.lit(1).cast("bigint").alias("steps"), F.col("score").alias("total")), 0)]
    size = reaches[0].count()
    while 2 ** (len(reaches) - 1) < size and not reaches[-1].where("up is not null").isEmpty():
        last = reaches[-1]
        above = last.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("total").alias("extra"))
        further = last.where("up is not null").join(above, "up").select("node", F.col("next").alias("up"), F.expr("steps + more").alias("steps"), F.expr("total + extra").alias("total"))
        reaches.append(stored(last.where("up is null").unionByName(further), len(reaches)))
    return reaches


def reply_paths(messages: DataFrame, tree: str, message: str, parent: str, score: str | None = None, keep: int | None = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree: ``tree``, ``message``, ``leaf`` and ``depth`` (0 for the root).

    A path's score is the mean of its messages' (a null one counts as 0), and
    each tree keeps the ``keep`` paths that score highest, all if None; of equal
    ones the smaller leaf goes first. Identifiers count within their tree and
    should be unique there; a row that repeats one adds no message. A message
    whose parent isn't in the tree is a root, and messages whose parents form
    a circle are on no path.
    """
    spark, at = messages.sparkSession, lambda name: F.struct(messages[tree].alias("tree"), messages[name].alias("id"))
    value = F.lit(0.0) if score is None else F.coalesce(messages[score].cast("double"), F.lit(0.0))
    rows = messages.select(at(message).alias("node"), F.when(messages[parent].isNotNull(), at(parent)).alias("parent"), value.alias("score"))
    rows = rows.groupBy("node").agg(F.min("parent").alias("parent"), F.max("score").alias("score"))
    folder = work_dir(spark, "reply-paths")
    rows.write.parquet(f"{folder}/messages")
    rows = spark.read.parquet(f"{folder}/messages")

    reaches = _reaches(rows, folder)
    answered = reaches[0].where("up is not null").select(F.col("up").alias("node")).distinct()
    leaves = reaches[-1].where("up is null").join(answered, "node", "left_anti").withColumn("mean", F.expr("total / steps"))
    if keep is not None:
        # first within parts of a tree, so that no task ranks all branches of a very large one
        for group in (["node.tree", F.pmod(F.xxhash64("node"), F.lit(RANK_PARTS))], ["node.tree"]):
            place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("mean"), "node"))
            leaves = leaves.withColumn("place", place).where(F.col("place") <= keep)

    # a leaf's ancestors lie at all sums of powers of two up to its depth
    paths = leaves.select(F.col("node").alias("leaf"), "node", (F.col("steps") - 1).alias("depth"))
    for k in reversed(range(len(reaches) - 1)):
        step = reaches[k].where("up is not null").select("node", "up")
        both = F.array(F.struct("node", "depth"), F.struct(F.col("up").alias("node"), (F.col("depth") - 2**k).alias("depth")))
        paths = paths.join(step, "node", "left").select("leaf", F.explode(F.when(F.col("up").isNull(), F.slice(both, 1, 1)).otherwise(both)).alias("p")).select("leaf", "p.*")
    paths.select(F.col("node.tree").alias("tree"), F.col("node.id").alias("message"), F.col("leaf.id").alias("leaf"), "depth").write.parquet(f"{folder}/paths")
    return spark.read.parquet(f"{folder}/paths")


def escaped(text: Column) -> Column:
    """The text without any character that could start markup; null becomes empty."""
    return F.replace(F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.replace(F.replace(F.replace(text, F.lit("&gt;"), F.lit(">")), F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_paths(paths: DataFrame, messages: DataFrame, tree: str, message: str, role: str, text: str, learn: str = "assistant") -> DataFrame:
    """One conversation for each path: ``tree``, ``leaf``, ``formatted`` and ``loss``.

    ``loss`` lists the spans (``start`` from 0, ``chars``) of the formatted text that a
    model learns to write: the texts of the role ``learn``, without markup.
    Rows that share an identifier follow each other.
    """
    said = messages.select(messages[tree].alias("t"), messages[message].alias("m"), (messages[role] == learn).alias("learn"),
                           F.concat(F.lit(OPEN), F.replace(escaped(messages[role]), F.lit(">"), F.lit("&gt;")), F.lit(">")).alias("head"), escaped(messages[text]).alias("body"))
    # paths go first: small ones are sent to the texts, which then move only once
    turns = said.join(paths, paths["tree"].eqNullSafe(said["t"]) & paths["message"].eqNullSafe(said["m"]))
    so_far = Window.partitionBy("tree", "leaf").orderBy("depth", "head", "body").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.length("head") + F.length("body") + len(CLOSE)
    turns = turns.withColumn("start", F.sum(size).over(so_far) - F.length("body") - len(CLOSE))
    turn = F.struct("start", F.concat("head", "body", F.lit(CLOSE)).alias("turn"))
    span = F.when(F.col("learn"), F.struct("start", F.length("body").alias("chars")))
    return turns.groupBy("tree", "leaf").agg(F.array_join(F.sort_array(F.collect_list(turn))["turn"], "").alias("formatted"), F.sort_array(F.collect_list(span)).alias("loss"))


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, OPEN)
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.struct(
        unescaped(F.substring_index(part, ">", 1)).alias("role"),
        unescaped(F.substring_index(F.substring(part, F.length(F.substring_index(part, ">", 1)) + 2, F.length(part)), CLOSE, 1)).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans of a formatted conversation, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda span: unescaped(F.substring(formatted, span["start"] + 1, span["chars"]))), "")


def format_conversations(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Formats conversations kept as rows with a turn number: each message replies to the one before it.

    Returns ``tree`` (the conversation), ``leaf`` (its last message),
    ``formatted`` and ``loss``. Rows without a turn number come first; those of
    one turn follow each other by role, and repeated rows are all kept. Null
    roles and texts count as empty, and rows without a conversation number form one.
    """
    message = F.struct(conversations[turn].alias("turn"), conversations[role].alias("role"), F.xxhash64(conversations[text]).alias("text"))
    rows = conversations.select(conversations[conversation].alias("conversation"), message.alias("message"), conversations[role].alias("role"), conversations[text].alias("text"))
    in_turn = Window.partitionBy("conversation").orderBy("message")
    replies = rows.select("conversation", "message").distinct().withColumn("before", F.lag("message").over(in_turn))
    return format_paths(reply_paths(replies, "conversation", "message", "before"), rows, "conversation", "message", "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation, reads it back, and returns sizes and digests of its turns and of the text to learn."""
    formatted = format_conversations(conversations)
    digest = lambda text: F.sha2(text, 256)
    read = formatted.select(F.col("tree").alias("conv_id"), turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
                            F.length("formatted").cast("bigint").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), digest(F.array_join(lines, "")).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"), "formatted_chars")
