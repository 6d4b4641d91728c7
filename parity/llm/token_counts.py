"""Exact token counts of whole texts under a SentencePiece BPE model.

Texts fall into pre-tokens (the white space before a word and the word), which
no piece crosses. The distinct new pre-tokens of a batch are laid out end to
end in one ragged array of symbols, and every pre-token merges its
lowest-rank pair in the same numpy step, until no pair of any is a piece. What
remains is counted; symbols without a piece count one token for each byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.pieces import SPACE, PieceVocabulary, default_model_path, vocabulary
from parity.plans.tables import read_table

#: Pre-tokens whose counts one worker remembers.
REMEMBERED = 400_000
#: Characters merged in one array, which bounds the memory of a step.
CHARS_AT_ONCE = 2_000_000
NO_PAIR = np.iinfo(np.int64).max


class PairMerger:
    """Merges ragged symbol arrays by the ranks of a vocabulary."""

    def __init__(self, vocab: PieceVocabulary):
        self.longest = vocab.longest
        single = sorted({c for piece in vocab.ids for c in piece})
        self.code = {c: i for i, c in enumerate(single)}
        for piece in vocab.ids:
            self.code.setdefault(piece, len(self.code))
        self.tokens = np.ones(len(self.code) + 1, np.int64)
        for c in single:
            if c not in vocab.ids:
                self.tokens[self.code[c]] = len(c.encode())
        self.points = np.array([ord(c) for c in single], np.int64)
        self.base = len(self.code) + 1
        pairs = {}
        for piece, i in vocab.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.code.get(piece[:cut]), self.code.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = (-vocab.scores[i], self.code[piece])
        self.keys = np.array(sorted(pairs), np.int64)
        found = [pairs[k] for k in self.keys.tolist()]
        order = {rank: i for i, rank in enumerate(sorted({rank for rank, _ in found}))}
        self.ranks = np.array([order[rank] for rank, _ in found], np.int64)
        self.merged = np.array([code for _, code in found], np.int64)

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol and its right neighbour: rank, and the merged symbol."""
        key = symbols[:-1] * self.base + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        fits = (self.keys[at] == key) & (owner[:-1] == owner[1:])
        return np.where(fits, self.ranks[at], NO_PAIR), self.merged[at]

    def _chosen(self, rank: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The pairs to merge now.

        In a short pre-token that is its lowest-rank pair, the leftmost of
        equals. A long run without spaces merges each pair that is lowest
        within twice the longest piece on both sides: no merge further away
        can reach it, so the outcome is that of one merge at a time.
        """
        order = np.where(rank == NO_PAIR, NO_PAIR, rank * len(rank) + np.arange(len(rank)))
        starts = np.flatnonzero(np.r_[True, owner[1:-1] != owner[:-2]])
        lengths = np.diff(np.r_[starts, len(rank)])
        best = np.repeat(np.minimum.reduceat(order, starts), lengths)
        reach = 2 * self.longest
        if lengths.max() > 2 * reach:
            for a, n in zip(starts[lengths > 2 * reach].tolist(), lengths[lengths > 2 * reach].tolist(), strict=True):
                padded = np.pad(order[a:a + n], reach, constant_values=NO_PAIR)
                best[a:a + n] = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1).min(axis=1)
        return np.flatnonzero((order == best) & (order != NO_PAIR))

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        at = np.minimum(np.searchsorted(self.points, text), len(self.points) - 1)
        known = self.points[at] == text
        symbols = np.where(known, at, self.base - 1)
        width = 1 + (text > 0x7F) + (text > 0x7FF) + (text > 0xFFFF)
        totals = np.bincount(owner[~known], width[~known], len(words)).astype(np.int64)
        while len(symbols) > 1:
            rank, merged = self._pairs(symbols, owner)
            take = self._chosen(rank, owner)
            symbols = symbols.copy()
            symbols[take] = merged[take]
            keep = np.ones(len(symbols), bool)
            keep[take + 1] = False
            busy = np.zeros(len(words), bool)
            busy[owner[take]] = True
            done = keep & ~busy[owner]
            counted = done & (symbols != self.base - 1)
            totals += np.bincount(owner[counted], self.tokens[symbols[counted]], len(words)).astype(np.int64)
            keep &= busy[owner]
            symbols, owner = symbols[keep], owner[keep]
        counted = symbols != self.base - 1
        return totals + np.bincount(owner[counted], self.tokens[symbols[counted]], len(words)).astype(np.int64)


class TokenCounter:
    """Counts the tokens of texts, remembering the pre-tokens seen before."""

    pre_tokens = re.compile(f"{SPACE}+[^{SPACE}]*")

    def __init__(self, vocab: PieceVocabulary):
        self.merger = PairMerger(vocab)
        self.seen: dict[str, int] = {}

    def _learn(self, words: set[str]) -> None:
        batch, size = [], 0
        for word in words:
            batch.append(word)
            size += len(word)
            if size >= CHARS_AT_ONCE:
                self.seen.update(zip(batch, self.merger.count(batch).tolist(), strict=True))
                batch, size = [], 0
        if batch:
            self.seen.update(zip(batch, self.merger.count(batch).tolist(), strict=True))

    def count(self, texts: list[str | None]) -> list[int]:
        split = [self.pre_tokens.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        self._learn(set().union(*split).difference(self.seen))
        return [sum(map(self.seen.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(vocabulary(path))


def slices(texts: pa.Array, chars: int = 1_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of whole texts of about so many characters, each with its first position."""
    first, batch, size = 0, [], 0
    for i in range(len(texts)):
        text = texts[i].as_py()
        batch.append(text)
        size += len(text or "")
        if size >= chars:
            yield first, batch
            first, batch, size = i + 1, [], 0
    if batch:
        yield first, batch


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", into: str = "n_tokens",
                 keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all but the text by default) with the token count of each text.

    Begin, end and other special tokens are not added, and their names inside
    a text are ordinary text. A null or empty text has 0 tokens. Repeated rows
    stay repeated. An input column named like ``into`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in (text, into)]
    narrow = docs.select(*[docs[c] for c in keep], docs[text].cast("string").alias(into))
    schema = docs.select(*[docs[c] for c in keep], F.lit(0).cast("bigint").alias(into)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            texts = batch.column(len(keep))
            counts = [n for _, part in slices(texts) for n in counter.count(part)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], names=[*keep, into])

    return narrow.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
    return count_tokens(sized, default_model_path()).withColumn("over_limit", F.col("n_tokens") > limit)
