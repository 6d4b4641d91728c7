"""Web archives (WARC 1.1): writing payloads as records, and reading them back.

Long blocks are written in segments. The first record holds the headers and
the first segment; ``continuation`` records name it by its identifier and carry
their segment number, the last one also the total length. Reading groups the
segments by the first record, puts them in order, checks the total length and
decodes the chunked transfer framing of the response inside.

Payloads that repeat are stored once: later captures are ``revisit`` records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.plans.tables import read_table, work_dir

#: Bytes of a block that one record holds.
SEGMENT_BYTES = 32_768
#: Records of one archive file; with the segment size it bounds what a reading task holds.
RECORDS_PER_FILE = 4_000
#: Bytes of one chunk of the transfer framing.
CHUNK_BYTES = 8_192
#: Repeated payloads whose first captures are sent to every task; more are joined by shuffling.
MAX_SENT_PAYLOADS = 500_000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
END = b"\r\n\r\n"


def chunked(payload: bytes) -> bytes:
    """HTTP's chunked transfer framing of a payload."""
    parts = (payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _payload(block: bytes) -> bytes:
    """The payload of a whole HTTP response."""
    return unchunked(block[block.index(END) + 4:])


def _record(kind: str, block: bytes, **fields: object) -> bytes:
    """A record without the blank lines that end it; fields that are None are left out."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", **{k.replace("_", "-"): v for k, v in fields.items()},
            "Content-Length": len(block)}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items() if v is not None)]).encode() + END + block


def _address(url: str | None) -> str | None:
    return None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~")


def records_of(key: str | None, url: str | None, date: str, payload: bytes, digest: str, first: str | None,
               first_url: str | None) -> Iterator[bytes]:
    """The records of one capture: a revisit of the capture ``first``, or a response in one or more segments."""
    common = {"WARC_Date": date, "WARC_Target_URI": _address(url),
              "WARC_Payload_Digest": f"sha256:{digest}", "X_Payload_Length": len(payload), "X_Capture_Key": None if key is None else quote(key)}
    if first is not None:
        yield _record("revisit", b"", WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      WARC_Refers_To_Target_URI=_address(first_url), WARC_Refers_To_Date=date, X_Refers_To_Key=quote(first), **common)
        return
    block, origin = HTTP_HEAD + chunked(payload), f"<urn:uuid:{uuid.uuid4()}>"
    segments = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    many = len(segments) > 1
    yield _record("response", segments[0], **common, Content_Type="application/http;msgtype=response", **{"WARC_Record_ID": origin},
                  WARC_Segment_Number=1 if many else None)
    for n, segment in enumerate(segments[1:], 2):
        yield _record("continuation", segment, WARC_Date=date, WARC_Segment_Origin_ID=origin, WARC_Segment_Number=n,
                      WARC_Segment_Total_Length=len(block) if n == len(segments) else None)


def write_archive(captures: DataFrame, path: str, key: str, url: str, payload: str, date: str = "1970-01-01T00:00:00Z",
                  least_bytes: int = 100) -> None:
    """Writes a capture for each row of ``captures`` as compressed WARC files in the folder ``path``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest key is the response and the others are revisits of it;
    rows that share that key are all responses. Revisits name the address and
    date of their response, by which other readers find it. A null payload
    counts as empty, a null address is left out, and rows without a key are
    responses.
    """
    spark = captures.sparkSession
    rows = captures.select(captures[key].alias("key"), captures[url].cast("string").alias("url"),
                           F.coalesce(captures[payload].cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.min(F.when(F.col("key").isNotNull(), F.struct("key", "url"))).alias("first"), F.count("key").alias("n"))
                .where("n > 1").select(F.col("digest").alias("repeated"), F.col("first.key").alias("first"), F.col("first.url").alias("first_url")))
    store = work_dir(spark, "repeated-payloads")
    repeated.write.parquet(store)
    repeated = spark.read.parquet(store)
    repeated = F.broadcast(repeated) if repeated.count() <= MAX_SENT_PAYLOADS else repeated
    first = F.when(F.col("key") != F.col("first"), F.col("first").cast("string"))
    rows = rows.join(repeated, F.col("digest") == F.col("repeated"), "left").select(F.col("key").cast("string"), "url", "payload", "digest",
                                                                                           first.alias("first"), "first_url")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                records = [r for k, u, p, d, f, a in zip(*(c.slice(i, 200).to_pylist() for c in batch.columns), strict=True)
                           for r in records_of(k, u, date, p, d, f, a)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    # the text writer puts two line ends after each row, which is how WARC ends a record; bytes pass unchanged
    (rows.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write
     .option("lineSep", END.decode()).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (with lower-case names) and block of every record of an uncompressed archive."""
    at = 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.index(END, at)
        fields = {k.decode().lower(): v.decode("utf-8", "replace") for k, v in FIELD.findall(data, data.index(b"\r\n", at), end)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4:at]


def _gunzip(data: bytes) -> bytes:
    """All members of a gzip file."""
    out = []
    while data:
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out)


RECORD = ("id string, type string, url string, key string, refers_to string, digest string, length bigint, "
          "segment int, total bigint, block binary")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record in the archive files of a folder; ``id`` of a continuation is that of its first record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda x: None if x is None else int(x)
        for batch in batches:
            for content in batch.column(0):
                rows = [{"id": f.get("warc-segment-origin-id", f.get("warc-record-id")), "type": f["warc-type"], "url": f.get("warc-target-uri"),
                         "key": f.get("x-capture-key"), "refers_to": f.get("x-refers-to-key"), "digest": f.get("warc-payload-digest", "").removeprefix("sha256:"),
                         "length": number(f.get("x-payload-length")), "segment": number(f.get("warc-segment-number")),
                         "total": number(f.get("warc-segment-total-length")), "block": block}
                        for f, block in parse_records(_gunzip(content.as_py()))]
                for i in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_pylist(rows[i:i + 500], schema=SCHEMA)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(run, RECORD)


SCHEMA = pa.schema([(name, {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind])
                    for name, kind in (c.split() for c in RECORD.split(", "))])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in a folder of archives: ``key``, ``url``, ``type``, ``refers_to``, ``payload``, ``n_bytes``, ``digest``, ``complete``.

    Revisits have no payload of their own; size and digest are those of the
    payload they repeat. A response whose segments are missing, repeated or of
    another total length has a null payload and ``complete`` false.
    """
    records = read_records(spark, path)
    long = records.where("segment is not null")
    text = lambda c: F.max(c).alias(c)
    joined = (long.groupBy("id").agg(F.max(F.when(F.col("segment") == 1, F.col("type"))).alias("type"), text("url"), text("key"), text("digest"),
                                     text("length"), text("total"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
              .withColumn("blocks", F.col("parts.block"))
              .withColumn("complete", F.coalesce((F.aggregate("blocks", F.lit(0).cast("bigint"), lambda n, b: n + F.octet_length(b)) == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
                                                 & (F.col("parts")[0]["segment"] == 1), F.lit(False))))
    columns = ["type", "url", "key", "refers_to", "digest", "length", "blocks", "complete"]
    captures = records.where("segment is null").withColumn("blocks", F.array("block")).withColumn("complete", F.lit(True)).select(*columns).union(
        joined.withColumn("refers_to", F.lit(None).cast("string")).select(*columns))
    schema = ("key string, url string, type string, refers_to string, payload binary, n_bytes bigint, digest string, complete boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, urls, keys, refers, digests, lengths, blocks, complete = (c.to_pylist() for c in batch.columns)
            payloads = [_payload(b"".join(parts)) if kind == "response" and ok else None
                        for kind, parts, ok in zip(kinds, blocks, complete, strict=True)]
            sizes = [n if p is None else len(p) for p, n in zip(payloads, lengths, strict=True)]
            digests = [d if p is None else hashlib.sha256(p).hexdigest() for p, d in zip(payloads, digests, strict=True)]
            arrays = (keys, urls, kinds, refers, payloads, sizes, digests, complete)
            names = [c.split()[0] for c in schema.split(", ")]
            types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, types, strict=True)], names=names)

    unquoted = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    return captures.mapInArrow(run, schema).withColumn("key", unquoted(F.col("key"))).withColumn("refers_to", unquoted(F.col("refers_to")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every web page, reads the archives back, and lists what each record holds."""
    path = work_dir(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), path, "page_id", "url", "html")
    return read_archive(spark, path).select(
        F.col("key").cast("bigint").alias("page_id"), F.col("n_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("bigint").alias("refers_to"))
