"""Fill-in-the-middle training texts: a part of a document moves behind what follows it.

A model that reads ``<P>`` start ``<S>`` end ``<M>`` learns to write the middle.
Tokens are the units of cutting, and all choices come from a digest of the
document's number, so they don't depend on the run.

Texts of any length are rearranged without holding one whole: each is cut into
pieces of a bounded number of tokens, which are dealt by document and sorted by
their place in the output. Tasks then read the pieces in order and keep nothing
but a running digest. Sorted back, the same pieces give the original text.
Documents that stay as they are don't travel.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.plans.tables import read_table

#: A word with the white space before it, or white space at the end.
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Output order of the sections by form: suffix-prefix-middle and prefix-suffix-middle.
FORMS = {"spm": (SUFFIX, PREFIX, MIDDLE), "psm": (PREFIX, SUFFIX, MIDDLE)}
#: Order of the sections in the original text.
ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Tokens of a piece.
PIECE_TOKENS = 4096

PIECE = "row bigint, id bigint, form string, n bigint, prefix_chars bigint, middle_chars bigint, at bigint, piece string, output string, restored string"
SCHEMA = pa.schema([(name, {"bigint": pa.int64(), "string": pa.string()}[kind]) for name, kind in (c.split() for c in PIECE.split(", "))])


def choices(key: int | None, n: int, percent: int, spm_percent: int, seed: int) -> tuple[str, int, int]:
    """Form of a document of ``n`` tokens, and the tokens before its middle and up to the middle's end."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    a, b, moved, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, last = sorted((a % (n + 1), b % (n + 1)))
    return "plain" if moved % 100 >= percent else "spm" if order % 100 < spm_percent else "psm", first, last


def pieces_of(key: int | None, text: str, percent: int, spm_percent: int, seed: int) -> Iterator[dict]:
    """The pieces of a document in output order; a plain one is a single row with its digest and no piece."""
    ends = np.fromiter((m.end() for m in TOKEN.finditer(text)), np.int64)
    n = len(ends)
    form, first, last = choices(key, n, percent, spm_percent, seed)
    if not text or form == "plain" or any(mark in text for mark in ORIGINAL):
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield {"id": key, "form": "plain", "n": n, "output": digest, "restored": digest}
        return
    bounds, at = np.concatenate(([0], ends)), 0
    sections = {PREFIX: (0, first), MIDDLE: (first, last), SUFFIX: (last, n)}
    facts = {"id": key, "form": form, "n": n, "prefix_chars": int(bounds[first]), "middle_chars": int(bounds[last] - bounds[first])}
    for mark in FORMS[form]:
        start, stop = sections[mark]
        yield facts | {"at": at, "piece": mark}
        for i in range(start, stop, PIECE_TOKENS):
            at += 1
            yield facts | {"at": at, "piece": text[bounds[i]:bounds[min(i + PIECE_TOKENS, stop)]]}
        at += 1


def _batches(rows: Iterator[dict], limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``limit`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row.get("piece") or "")
        if size >= limit:
            yield pa.RecordBatch.from_pylist(held, schema=SCHEMA)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=SCHEMA)


def _mapped(frame: DataFrame, body: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """``frame`` of pieces with the rows of each partition passed through ``body`` one after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(body(row for batch in batches for i in range(0, len(batch), 256) for row in batch.slice(i, 256).to_pylist()))
    return frame.mapInArrow(run, PIECE)


def _written(rows: Iterator[dict]) -> Iterator[dict]:
    """Digests each output as it streams by, and places its pieces as the original had them.

    Marks in the output tell the section of what follows. They go, and a row
    with the digest follows the last piece of the document.
    """
    for _, pieces in groupby(rows, lambda row: row["row"]):
        digest, section, row = hashlib.sha256(), 0, {}
        for row in pieces:
            if row["piece"] is None:
                break
            digest.update(row["piece"].encode())
            if row["piece"] in ORIGINAL:
                section = ORIGINAL[row["piece"]]
            else:
                yield row | {"at": (section << 40) + row["at"]}
        yield row if row["output"] else row | {"at": None, "piece": None, "output": digest.hexdigest()}


def _restored(rows: Iterator[dict]) -> Iterator[dict]:
    """One row for each document with the digest of its original text, read from pieces in original order."""
    digest = hashlib.sha256()
    for row in rows:
        if row["piece"] is not None:
            digest.update(row["piece"].encode())
            continue
        yield row if row["restored"] else row | {"restored": digest.hexdigest()}
        digest = hashlib.sha256()


def output_pieces(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """Cuts every document and returns its pieces, not yet in order.

    The texts of one ``row`` joined by ``at`` are a training text; a document that stays
    plain has no ``piece``, and its text is the original. ``percent`` of the
    documents are rearranged, ``spm_percent`` of these with the suffix first.
    Empty texts and texts that hold a mark stay plain. Null texts count as
    empty, repeated rows are separate documents, and ``key`` may be null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches({"row": row} | piece for batch in batches for i in range(len(batch))
                        for row, k, t in [(batch.column(c)[i].as_py() for c in range(3))] for piece in pieces_of(k, t or "", percent, spm_percent, seed))

    rows = documents.select(F.monotonically_increasing_id().alias("row"), documents[key].cast("bigint").alias("id"), documents[text].alias("text"))
    return rows.mapInArrow(run, PIECE)


def assembled(pieces: DataFrame) -> DataFrame:
    """Streams the pieces of each document in output order, then in original order, and returns one row for each with both digests."""
    written = _mapped(pieces.repartition("row").sortWithinPartitions("row", "at"), _written)
    # a document's pieces share a partition, so restoring sorts them there again without another shuffle
    return _mapped(written.sortWithinPartitions("row", F.col("at").asc_nulls_last()), _restored)


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearranges half of ``documents`` for filling in the middle; digests of every output and of the text restored from it."""
    done = assembled(output_pieces(read_table(spark, tables_dir, "documents")))
    return done.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", F.col("output").alias("output_sha256"), F.col("restored").alias("restored_sha256"))
