"""Sampled segmentations of texts into SentencePiece pieces, and the way back.

Every text is a lattice of pieces. A forward pass sums the probability of all
segmentations up to each character; sampling then walks backwards and draws
each piece in proportion to the mass behind it, so a whole segmentation comes
out with exactly its probability. The draws depend only on the seed, the row's
key and the position in the text: the same row always gives the same pieces,
however rows are batched or retried. Decoding restores the text exactly.

BPE models hold merge ranks, not probabilities. Ranks follow frequency, so by
Zipf's law a piece of rank ``r`` gets a weight of ``1 / (r + 1)``; raising all
weights to ``sharpness`` favours fewer, longer pieces.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.pieces import SPACE, PieceVocabulary, default_model_path, vocabulary
from parity.llm.token_counts import slices
from parity.llm.words import unused
from parity.plans.tables import read_table

#: Lattice edges one worker remembers before it starts afresh.
REMEMBERED_EDGES = 3_000_000
#: Characters encoded, or laid out as new lattices, in one step, which bounds its memory.
CHARS_AT_ONCE = 500_000
#: Piece ids decoded in one step, which bounds its memory.
IDS_AT_ONCE = 1_000_000
#: Below this mass the last positions of a long run are scaled up; only their ratios matter.
TINY = 1e-150


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceTrie:
    """All pieces as a trie in arrays, so that many texts are matched in one step."""

    def __init__(self, vocab: PieceVocabulary, sharpness: float):
        points = sorted({ord(c) for p in vocab.ids for c in p.replace(SPACE, " ")})
        self.size = len(points)
        self.code = np.full(0x110000, -1, np.int32)
        self.code[points] = np.arange(len(points))
        code = {c: i for i, c in enumerate(points)}
        moves: dict[int, int] = {}
        ends = {}
        for piece, i in vocab.ids.items():
            state = 0
            for c in piece.replace(SPACE, " "):
                state = moves.setdefault(state * self.size + code[ord(c)], len(moves) + 1)
            ends[state] = i
        self.keys = np.array(sorted(moves), np.int64)
        self.next = np.array([moves[k] for k in self.keys.tolist()], np.int64)
        self.piece = np.full(len(moves) + 1, -1, np.int64)
        self.piece[list(ends)] = list(ends.values())
        self.weight = np.maximum(1.0, 1.0 - np.array(vocab.scores)) ** -sharpness
        self.longest = vocab.longest

    def matches(self, text: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece in ``text``; ``room`` holds the characters left in each word."""
        code = self.code[text]
        start, state, found = np.arange(len(text)), np.zeros(len(text), np.int64), []
        for n in range(1, self.longest + 1):
            c = code[start + n - 1]
            key = state * self.size + c
            move = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = (self.keys[move] == key) & (c >= 0)
            start, state = start[on], self.next[move[on]]
            whole = self.piece[state] >= 0
            found.append((start[whole], np.full(int(whole.sum()), n), self.piece[state[whole]]))
            more = room[start] > n
            start, state = start[more], state[more]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class PieceSampler:
    """Lattices of the pre-tokens seen so far, laid out for sampling many at once.

    The pieces ending at a node (a position in a pre-token) lie side by side
    from ``first[node]`` on and share 2**32 numbers in proportion to their
    mass; ``upto`` holds where each share ends.
    """

    pre_tokens = re.compile(" +[^ ]*")

    def __init__(self, vocab: PieceVocabulary, sharpness: float):
        self.trie = PieceTrie(vocab, sharpness)
        self.bytes = vocab.byte_ids
        self.rare = len(vocab.pieces) ** -sharpness
        self.forget()

    def forget(self) -> None:
        self.node: dict[str, int] = {}
        self.nodes = 0
        self.first, self.upto = np.empty(0, np.int32), np.empty(0, np.int64)
        self.back, self.piece = np.empty(0, np.int32), np.empty(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Forward pass over all words at once: the mass of each position, from left to right."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(sizes)
        offset = np.arange(len(text)) - np.repeat(ends - sizes, sizes)
        start, length, piece = self.trie.matches(text, np.repeat(sizes, sizes) - offset)
        bare = np.ones(len(text), bool)
        bare[start[length == 1]] = False
        bare = np.flatnonzero(bare)  # characters without a piece; the code point stands for their bytes until the end
        weight = np.r_[self.trie.weight[piece], np.full(len(bare), self.rare)]
        start, length, piece = np.r_[start, bare], np.r_[length, np.ones(len(bare), np.int64)], np.r_[piece, -text[bare] - 1]
        word = np.repeat(np.arange(len(words)), sizes)[start]
        source = start + word  # each word has a node more than it has characters
        target = source + length
        order = np.argsort(target * (self.trie.longest + 1) + length)
        source, target, length, piece, weight = (x[order] for x in (source, target, length, piece, weight))
        depth = offset[target - word[order] - 1] + 1
        by_depth = np.argsort(depth, kind="stable")
        cuts = np.searchsorted(depth[by_depth], np.arange(1, int(sizes.max()) + 2))
        mass, share = np.ones(len(text) + len(words)), np.empty(len(source))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            edges = by_depth[a:b]
            node = target[edges]
            heads = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            part = mass[source[edges]] * weight[edges]
            total = np.add.reduceat(part, heads)
            share[edges] = part / np.repeat(total, np.diff(np.r_[heads, len(edges)]))
            mass[node[heads]] = total
            for n in node[heads[total < TINY]].tolist():
                mass[max(0, n - self.trie.longest):n + 1] /= TINY
        heads = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
        counts = np.diff(np.r_[heads, len(target)])
        upto = share.copy()
        for k in range(1, int(counts.max())):
            more = heads[counts > k] + k
            upto[more] += upto[more - 1]
        upto = np.minimum(upto * 2.0**32, 2.0**32).astype(np.int64)
        upto[heads + counts - 1] = 2**32
        self.node.update(zip(words, (self.nodes + ends - sizes + np.arange(len(words))).tolist(), strict=True))
        first = np.zeros(len(text) + len(words), np.int32)
        first[target[heads]] = heads + len(self.upto)
        self.first, self.upto = np.concatenate([self.first, first]), np.concatenate([self.upto, upto])
        self.back = np.concatenate([self.back, length.astype(np.int32)])
        self.piece = np.concatenate([self.piece, piece.astype(np.int32)])
        self.nodes += len(text) + len(words)

    def encode(self, texts: list[str | None], seeds: np.ndarray) -> list[np.ndarray | None]:
        """Sampled piece ids of each text; ``seeds`` holds a 64-bit number for each."""
        split = [self.pre_tokens.findall(" " + t) if t else [] for t in texts]
        if len(self.upto) > REMEMBERED_EDGES:
            self.forget()
        new, size = [], 0
        for word in set().union(*split).difference(self.node):
            new.append(word)
            size += len(word)
            if size >= CHARS_AT_ONCE:
                self._learn(new)
                new, size = [], 0
        if new:
            self._learn(new)
        words = [w for part in split for w in part]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        base = np.fromiter(map(self.node.__getitem__, words), np.int64, len(words))
        start = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(texts)), [len(part) for part in split])
        lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        row_start = np.cumsum(lengths) - lengths
        ahead = row_start[row]
        seed = seeds[row]
        left = sizes
        found = np.zeros(int(lengths.sum()), np.int32)
        taken = np.zeros(len(found), bool)
        while len(left):
            position = start + left - ahead
            number = _mix(seed + position.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            number = number.astype(np.int64)
            edge = self.first[base + left]
            on = np.flatnonzero(self.upto[edge] <= number)
            while len(on):
                edge[on] += 1
                on = on[self.upto[edge[on]] <= number[on]]
            left = left - self.back[edge]
            taken[start + left] = True
            found[start + left] = self.piece[edge]
            go = left > 0
            if not go.all():
                start, base, seed, ahead, left = start[go], base[go], seed[go], ahead[go], left[go]
        at = np.cumsum(np.r_[0, taken])[np.r_[row_start, len(found)]]
        ids = found[taken]
        return [None if t is None else self._with_bytes(ids[at[i]:at[i + 1]]) for i, t in enumerate(texts)]

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        rare = np.flatnonzero(ids < 0)
        if not len(rare):
            return ids.astype(np.int32)
        out, last = [], 0
        for i in rare.tolist():
            out += [ids[last:i], [self.bytes[b] for b in chr(-int(ids[i]) - 1).encode("utf-8")]]
            last = i + 1
        return np.concatenate([*out, ids[last:]]).astype(np.int32)


class PieceDecoder:
    """Piece ids back to text."""

    def __init__(self, vocab: PieceVocabulary):
        raw = [p.replace(SPACE, " ").encode() for p in vocab.pieces]
        for b, i in enumerate(vocab.byte_ids):
            raw[i] = bytes([b])
        self.raw = pa.array(raw, pa.large_binary())

    def decode(self, ids: pa.ListArray, ends: np.ndarray) -> list[str | None]:
        """The text of each list of ids; ``ends`` holds where each list ends among all ids."""
        _, offsets, spelled = self.raw.take(ids.flatten()).buffers()
        cuts = np.frombuffer(offsets, np.int64)[np.r_[0, ends]].tolist() if ends[-1] else [0] * (len(ids) + 1)
        spelled = memoryview(spelled or b"")
        return [str(spelled[a:b], "utf-8", "replace")[1:] if there else None
                for a, b, there in zip(cuts[:-1], cuts[1:], ids.is_valid().to_pylist(), strict=True)]


@lru_cache(maxsize=2)
def _sampler(path: str, sharpness: float) -> PieceSampler:
    return PieceSampler(vocabulary(path), sharpness)


@lru_cache(maxsize=2)
def _decoder(path: str) -> PieceDecoder:
    return PieceDecoder(vocabulary(path))


def _row_seeds(keys: pa.Array, seed: int) -> np.ndarray:
    """A 64-bit number for each key; null keys share one."""
    return _mix(np.array([zlib.crc32(str(k).encode()) | zlib.adler32(str(k).encode()) << 32 for k in keys.to_pylist()], np.uint64)
                + np.uint64(seed))


def encode_pieces(docs: DataFrame, model_path: str, key: str | Column = "doc_id", text: str = "text", into: str = "pieces",
                  seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """All columns but the text, with the sampled piece ids of each text.

    A null text gives null, an empty one an empty list. Rows with equal keys
    and texts get the same pieces, as the draws depend on the key; a key of
    document and epoch gives each epoch a segmentation of its own. Characters without a piece
    (and the space mark itself, which would decode to a space) become their
    UTF-8 bytes. An input column named like ``into`` is replaced.
    """
    keep = [c for c in docs.columns if c not in (text, into)]
    narrow = docs.select(*[docs[c] for c in keep], (docs[key] if isinstance(key, str) else key).cast("string").alias(unused("row key", docs.columns)),
                         docs[text].cast("string").alias(into))
    schema = docs.select(*[docs[c] for c in keep], F.lit(None).cast("array<int>").alias(into)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model_path, sharpness)
        for batch in batches:
            seeds = _row_seeds(batch.column(len(keep)), seed)
            for first, part in slices(batch.column(len(keep) + 1), CHARS_AT_ONCE):
                ids = pa.array(sampler.encode(part, seeds[first:first + len(part)]), pa.list_(pa.int32()))
                kept = batch.slice(first, len(part)).columns[:len(keep)]
                yield pa.RecordBatch.from_arrays([*kept, ids], names=[*keep, into])

    return narrow.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model_path: str, pieces: str = "pieces", into: str = "text") -> DataFrame:
    """All columns with the text that the piece ids spell; null ids give null."""
    keep = [c for c in encoded.columns if c != into]
    narrow = encoded.select(*[encoded[c] for c in keep])
    schema = encoded.select(*[encoded[c] for c in keep], F.lit(None).cast("string").alias(into)).schema
    at = keep.index(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(model_path)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(at)), 0).to_numpy(), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(ends // IDS_AT_ONCE)) + 1).tolist(), len(ends)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a < b:
                    part = batch.slice(a, b - a)
                    texts = decoder.decode(part.column(at), ends[a:b] - (ends[a - 1] if a else 0))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*keep, into])

    return narrow.mapInArrow(run, schema)


def sampled_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled pieces of every document, for training with varied segmentations, and the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, default_model_path())
    return decode_pieces(encoded, default_model_path()).withColumn("n_pieces", F.size("pieces"))
