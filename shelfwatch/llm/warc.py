"""Archive web pages as compressed WARC files, and read such files back.

Pages of equal content are archived once: the page of the smallest id is a response record, the
others are revisit records that refer to it. Each file holds an archive of bounded size: first a Zstandard
dictionary, built from the archive's own records, in a skippable frame, then one frame for each record. So any
record can be read on its own, and small pages compress as well as if they were one text.

Spark writes the files, so they can go wherever it can write, and a lost task leaves none behind. Its text
writer puts a separator after each row; an empty skippable frame serves as one, which readers pass over.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST = 100  # bytes of a payload from which on repeats are revisits
ARCHIVE = 32 << 20  # bytes of records from which on the next archive begins
DICTIONARY = 64 << 10
SAMPLE = 100 * DICTIONARY  # bytes of records that a dictionary is built from
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # a skippable Zstandard frame of length 0
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def record_id(crawl: int, page: int) -> str:
    """A record's name: the upper half tells the crawl, the lower half the page."""
    return f"<{uuid.UUID(int=crawl << 64 | page & (1 << 64) - 1).urn}>"


def page_of(name: str) -> int:
    low = uuid.UUID(name.strip("<>")).int & (1 << 64) - 1
    return low - (1 << 64) if low >> 63 else low


def record(crawl: int, date: str, page: int, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """A response record, or a revisit of the page ``first``, whose block is the response's header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "about:blank")
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": record_id(crawl, page), "WARC-Date": date,
              "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}"}
    if first is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": record_id(crawl, first)}
        payload = b""
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + len(payload))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", http, payload, b"\r\n\r\n"))


def archive(records: list[bytes]) -> bytes:
    """Records as one file: the dictionary's frame, then a frame for each record."""
    every = max(1, sum(map(len, records)) // SAMPLE)
    sample = [r[:SAMPLE] for r in records[::every]]
    try:
        words = zstandard.train_dictionary(DICTIONARY, sample, k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from
        words = b"".join(sample)[:DICTIONARY]
    writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words), write_checksum=True)
    return b"".join((DICTIONARY_FRAME, len(words).to_bytes(4, "little"), words, *map(writer.compress, records)))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id, url, html`` as WARC files below ``path``, a new folder. A null page is an empty one.

    Rows without an id are left out. Repeated rows are archived each; of equal pages with the same, smallest id all are
    responses. Equal pages are found by digest, counted before they are shuffled, and pages meet their
    record's type by their id, so many copies of one page burden no task.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    sized = known.where(F.length("html") >= LEAST).select("page_id", "digest")
    repeated = sized.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where(F.col("first") < F.col("last"))
    visits = sized.join(repeated, "digest").where(F.col("page_id") > F.col("first")).select(
        F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first").distinct()
    rows = known.join(visits, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left").select(
        "page_id", "url", "html", "digest", "first")
    crawl, date = uuid.uuid4().int >> 64, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0
        for batch in batches:
            for i in range(batch.num_rows):
                held.append(record(crawl, date, *(column[i].as_py() for column in batch.columns)))
                size += len(held[-1])
                if size >= ARCHIVE:
                    yield pa.RecordBatch.from_arrays([pa.array([archive(held)])], names=["archive"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([archive(held)])], names=["archive"])

    files = rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    files.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path)


def fields_of(source: io.BufferedReader) -> dict[str, str]:
    """A header's fields, their names in lower case, up to the empty line that ends it."""
    lines = iter(lambda: source.readline().rstrip(b"\r\n").decode(), "")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records_of(data: bytes) -> Iterator[tuple]:
    """The records of an archive, with the columns of ``RECORD``."""
    words = data[8:8 + int.from_bytes(data[4:8], "little")] if data[:4] == DICTIONARY_FRAME else b""
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
    source = io.BufferedReader(reader.stream_reader(data, read_across_frames=True))
    while source.readline():  # the version
        fields = fields_of(source)
        block = io.BytesIO(source.read(int(fields["content-length"])))
        block.readline()  # the status
        size, payload = int(fields_of(block)["content-length"]), block.read()
        source.read(4)
        revisit = fields["warc-type"] == "revisit"
        yield (page_of(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], page_of(fields["warc-refers-to"]) if revisit else None,
               size, fields["warc-payload-digest"].partition(":")[2], None if revisit else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``: ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload``. A revisit has no payload of its own, but its page's size and digest."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows: list[tuple] = []
                for row in records_of(data.as_py()):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RECORD, strict=True)], schema=RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        unpack, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
