"""Document quality from a linear-chain conditional random field over lines.

Every line with words is labelled good or bad. The score of a line depends on
its own features and those of the lines before and after it, and on the label
of its neighbour; forward-backward gives each line's probability of being good.
The quality of a document is the mean of these, weighted by line length.

Training knows only whole documents: all lines of a document carry its label,
and the chain learns how far lines follow their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.shingles import hashed_words, joined, mix
from parity.llm.token_counts import slices
from parity.plans.tables import read_table

#: What is counted in the bytes of each line.
MARKS = (b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!", b".,;:?")
FEATURES = 5 + len(MARKS)


def _repeats(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether a value occurred earlier in the same document."""
    again = np.ones(len(values), bool)
    again[np.unique(mix(values + mix(owner.astype(np.uint64))), return_index=True)[1]] = False
    return again


@dataclass
class Lines:
    """Lines with words, in order: features, length in bytes, and where each document's lines begin."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(np.r_[self.first, len(self.length)])


def read_lines(texts: list[str | None]) -> Lines:
    data, ends = joined(texts)
    hashes, starts = hashed_words(data)
    if not len(starts):
        return Lines(np.empty((0, 3 * FEATURES)), np.empty(0), np.zeros(len(texts), np.int64))
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)
    heads = np.flatnonzero(np.r_[True, line[1:] != line[:-1]])
    words = np.diff(np.r_[heads, len(line)]).astype(float)
    owner = np.searchsorted(ends, starts, side="right")
    lines, docs = line[heads], owner[heads]
    begin, end = np.r_[0, breaks[:-1] + 1][lines], breaks[lines]
    length = (end - begin).astype(float)
    own = np.zeros((len(heads), FEATURES))
    own[:, 0] = 1
    own[:, 1] = np.log1p(words) / 5
    own[:, 2] = np.minimum(length / words, 20) / 10
    runs = np.zeros(len(hashes), np.uint64)
    for ahead in range(3):
        runs = mix(runs + np.r_[hashes[ahead:], np.zeros(ahead, np.uint64)])
    own[:, 3] = np.add.reduceat(_repeats(runs, owner).astype(float), heads) / words
    place = np.arange(len(hashes)) - np.repeat(heads, words.astype(int))
    own[:, 4] = _repeats(np.add.reduceat(mix(hashes + place.astype(np.uint64)), heads), docs)
    for i, marks in enumerate(MARKS, 5):
        table = np.zeros(256, np.int64)
        table[list(marks)] = 1
        upto = np.r_[0, np.cumsum(table[data])]
        own[:, i] = np.minimum((upto[end] - upto[begin]) / words, 3)
    same = np.r_[docs[1:] == docs[:-1], False]
    after, before = np.zeros_like(own), np.zeros_like(own)
    after[same] = own[1:][same[:-1]]
    before[1:][same[:-1]] = own[:-1][same[:-1]]
    return Lines(np.hstack([own, before, after]), length, np.searchsorted(docs, np.arange(len(texts))))


@dataclass
class LineField:
    """Weights of the features towards good, and the scores of moving between bad (0) and good (1)."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of (bad, good), and the expected number of moves between labels."""
        score = lines.features @ self.weights
        own = np.stack([-score / 2, score / 2], axis=1)
        ahead, behind = own.copy(), np.zeros_like(own)
        order = np.argsort(-lines.counts, kind="stable")
        first, counts = lines.first[order], lines.counts[order]
        longest = int(counts.max(initial=0))
        running = np.searchsorted(-counts, -np.arange(longest + 1), side="left")  # documents with more lines than that
        for t in range(1, longest):
            at = first[:running[t]] + t
            ahead[at] += np.logaddexp(ahead[at - 1, :1] + self.moves[0], ahead[at - 1, 1:] + self.moves[1])
        for t in range(longest - 2, -1, -1):
            at = first[:running[t + 1]] + t
            later = own[at + 1] + behind[at + 1]
            behind[at] = np.logaddexp(later[:, :1] + self.moves[:, 0], later[:, 1:] + self.moves[:, 1])
        both = ahead + behind
        total = np.logaddexp(both[:, 0], both[:, 1])
        inner = np.ones(len(score), bool)
        inner[lines.first[lines.counts > 0]] = False
        at = np.flatnonzero(inner)
        pairs = np.exp(ahead[at - 1][:, :, None] + self.moves + (own[at] + behind[at])[:, None, :] - total[at][:, None, None])
        return np.exp(both - total[:, None]), pairs.sum(axis=0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The quality of each text from 0 to 1; 0 for texts without words."""
        lines = read_lines(texts)
        if not len(lines.length):
            return np.zeros(len(texts))
        good = np.r_[0, np.cumsum(self.marginals(lines)[0][:, 1] * lines.length)]
        length = np.r_[0, np.cumsum(lines.length)]
        ends = lines.first + lines.counts
        return np.clip((good[ends] - good[lines.first]) / np.maximum(length[ends] - length[lines.first], 1), 0, 1)


def fit(texts: list[str | None], labels: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> LineField:
    """Maximum likelihood of the documents' labels on all their lines, by Adam."""
    lines = read_lines(texts)
    truth = np.repeat(labels, lines.counts).astype(float)
    inner = np.maximum(lines.counts - 1, 0)
    seen = np.diag([inner[labels == 0].sum(), inner[labels == 1].sum()]).astype(float)
    size = max(len(truth), 1)
    x = np.zeros(lines.features.shape[1] + 4)
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        field = LineField(x[:-4], x[-4:].reshape(2, 2))
        chance, moves = field.marginals(lines)
        gradient = np.r_[lines.features.T @ (truth - chance[:, 1]), (seen - moves).ravel()] / size - penalty * x
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        x = x + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(x[:-4], x[-4:].reshape(2, 2))


def fit_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = 4000) -> LineField:
    """Fits on at most ``most`` labelled documents, drawn by the hash of their key.

    Labels other than 0 and 1, and labels without a document, are left out.
    """
    drawn = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("label of row"))
             .orderBy(F.xxhash64(key), key).limit(most))
    rows = docs.select(key, text).join(F.broadcast(drawn), key).orderBy(key, text).select(text, "label of row").collect()
    return fit([r[0] for r in rows], np.array([r[1] for r in rows], int))


def score_documents(docs: DataFrame, field: LineField, text: str = "text", into: str = "score") -> DataFrame:
    """All columns but the text, with the quality of each text; 0 for null texts and those without words.

    An input column named like ``into`` is replaced.
    """
    keep = [c for c in docs.columns if c not in (text, into)]
    schema = docs.select(*[docs[c] for c in keep], F.lit(0.0).alias(into)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [field.score(part) for _, part in slices(batch.column(len(keep)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([*scores, np.empty(0)]))], names=[*keep, into])

    return docs.select(*[docs[c] for c in keep], docs[text].cast("string")).mapInArrow(run, schema)


def is_held_out(key: Column) -> Column:
    """A quarter of the documents, by their key, whose labels are never learned."""
    return F.crc32(key.cast("string")) % 4 == 2


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return score_documents(docs, fit_on(docs, labels)).select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
