"""Web pages as WARC archives, and reading the archives back.

Pages with equal payloads are stored once: the first is a ``response``, the
others are ``revisit`` records that refer to it and hold its digest only.

A reader has to find the records in a stream of bytes in which a payload may
itself contain what looks like a record. Each task reports every place where a
record could begin, with the place where its successor would have to begin
according to its length. The chain that starts at the beginning of a file holds
the real records; what it never reaches was payload. Within a block of the file
the task that reads it already knows where each chain leaves the block. From
block to block the chain is followed by pointer jumping: in every round, links
are joined with themselves and so reach twice as far.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import ensure_checkpoint_dir, scratch_path

#: Smaller payloads are stored again each time.
LEAST_SHARED_BYTES = 100
FILE_RECORDS = 20_000
#: Bytes of an archive whose possible records are linked within a task.
BLOCK_BYTES = 64 << 20

#: Begins a record; the rest of the line is the minor version.
_MAGIC = b"WARC/1."
_GAP = b"\r\n\r\n"
_BREAK = _GAP + _MAGIC
_FIELD = re.compile(rb"^([\w-]+):[ \t]*(.*?)[ \t]*\r?$", re.M)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as gzip-compressed archives in a new
    folder. A NULL ``html`` is an empty payload, a NULL ``url`` an empty address and
    a NULL ``page_id`` an empty id.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes the one
    with the smallest ``page_id`` is the response. Pages without an id cannot be
    referred to: if no other has their payload, each is a response.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    described = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("bytes"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    keys = described.filter(F.col("bytes") >= LEAST_SHARED_BYTES).select("page_id", "bytes", "digest")
    shared = keys.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"), F.min("bytes").alias("bytes")
    ).filter("n > 1 AND first IS NOT NULL")
    # Joined by size as well, so that Spark can split a payload with very many pages.
    repeats = keys.join(shared, ["digest", "bytes"]).filter("NOT page_id <=> first").select(
        F.col("page_id").alias("again_id"), F.col("digest").alias("again_digest"), "first").distinct()
    folder = scratch_path(spark, "repeated-pages")
    repeats.write.parquet(folder)

    again = F.col("first").isNotNull()
    same = F.col("page_id").eqNullSafe(F.col("again_id")) & (F.col("digest") == F.col("again_digest"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(_MAGIC.decode() + "1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(again, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">")))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(again, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"), F.when(again, "").otherwise(F.col("payload")),
    )
    described.join(spark.read.parquet(folder), same, "left").select(record.alias("value")).write.options(
        lineSep=_GAP.decode(), compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path)


@dataclass
class _Candidate:
    """A possible record whose payload is still being read."""

    at: int
    next: int
    fields: dict[bytes, bytes]
    missing: int
    #: Whether the mark after the header already belongs to the payload.
    starts_with_mark: bool
    #: Where the chain from here leaves the block; known at the block's end.
    exit: int | None = None
    digest: hashlib._Hash = field(default_factory=hashlib.sha256)

    def read_on(self, text: bytes) -> bool:
        """Take the next row and the mark before it; true once complete."""
        data = (_MAGIC if self.starts_with_mark else _BREAK) + text
        self.starts_with_mark = False
        return self.read(data)

    def read(self, data: bytes) -> bool:
        self.digest.update(data[:self.missing])
        self.missing -= min(self.missing, len(data))
        return not self.missing


_CANDIDATE = pa.schema([("file", pa.string()), ("at", pa.int64()), ("next", pa.int64()), ("exit", pa.int64()), ("record_id", pa.string()),
                        ("record_type", pa.string()), ("bytes", pa.int64()), ("digest", pa.string()),
                        ("refers_to", pa.string())])


def _close_block(block: list[_Candidate]) -> None:
    """Tell each candidate of a block where its chain leaves the block."""
    exits: dict[int, int] = {}
    for x in reversed(block):
        x.exit = exits[x.at] = exits.get(x.next, x.next)
    block.clear()


def _candidates(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Every possible record of the files of a task. The text between two marks
    arrives as one row; a payload with marks in it spans several rows, so its
    digest is carried on from row to row."""
    file, at = None, 0
    open_records: list[_Candidate] = []
    block: list[_Candidate] = []
    done: list[tuple[str, _Candidate]] = []

    def known() -> pa.RecordBatch:
        rows = [_described(name, x) for name, x in done if x.exit is not None]
        done[:] = [(name, x) for name, x in done if x.exit is None]
        return pa.RecordBatch.from_pylist(rows, _CANDIDATE)

    for batch in batches:
        for name, start, text in zip(*(batch.column(k).to_pylist() for k in ("file", "start", "value")), strict=True):
            if start:
                raise ValueError(f"{name} was split; archives are read whole, so they must be compressed with gzip")
            if name != file:
                _close_block(block)
                file, at, open_records = name, 0, []
                if text.startswith(_MAGIC):
                    text = text[len(_MAGIC):]
                else:
                    at -= len(_MAGIC)  # no record begins the file, so no chain does
            else:
                complete = [x.read_on(text) for x in open_records]
                done += [(file, x) for x in compress(open_records, complete)]
                open_records = [x for x, over in zip(open_records, complete, strict=True) if not over]
            if block and block[0].at // block_bytes < at // block_bytes:
                _close_block(block)
            head, gap, rest = text.partition(_GAP)
            fields = {k.lower(): v for k, v in _FIELD.findall(head)}
            length = fields.get(b"content-length", b"")
            if length.isdigit():
                begin = at + len(_MAGIC) + len(head) + len(_GAP)
                found = _Candidate(at, begin + int(length) + len(_GAP), fields, int(length), not gap)
                block.append(found)
                if gap and found.read(rest):
                    done.append((file, found))
                else:
                    open_records.append(found)
            at += len(_MAGIC) + len(text) + len(_GAP)
        yield known()
    _close_block(block)
    yield known()


def _described(file: str, x: _Candidate) -> dict:
    def text(name: bytes) -> str | None:
        return x.fields[name].decode("utf-8", "replace") if name in x.fields else None

    revisit = text(b"warc-type") == "revisit"
    length = x.fields.get(b"warc-payload-length" if revisit else b"content-length", b"")
    return {
        "file": file, "at": x.at, "next": x.next, "exit": x.exit, "record_id": text(b"warc-record-id"), "record_type": text(b"warc-type"),
        "bytes": int(length) if length.isdigit() else None,
        "digest": (text(b"warc-payload-digest") or "").removeprefix("sha256:") if revisit else x.digest.hexdigest(),
        "refers_to": text(b"warc-refers-to"),
    }


def read_archives(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The records of gzip-compressed archives, version 1.0 or 1.1: ``record_id, record_type, bytes,
    digest, refers_to``.

    Size and digest are those of the full payload: computed from it for a
    response, stated by the record for a revisit. A record cut off by the end of
    its file is left out; a file that does not begin with a record has none.
    """
    ensure_checkpoint_dir(spark)
    rows = spark.read.option("lineSep", _BREAK.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("value"))
    found = rows.mapInArrow(
        partial(_candidates, block_bytes=block_bytes), "file string, at long, next long, exit long, record_id string, record_type string, bytes long, "
                     "digest string, refers_to string",
    ).withColumns({"file": F.xxhash64("file"), "block": F.floor(F.col("at") / block_bytes)}).checkpoint()
    entries = _entries(found.select("file", "at", F.col("exit").alias("next"))).select(
        "file", F.floor(F.col("at") / block_bytes).alias("block"), F.col("at").alias("entry"))
    records = ["record_id", "record_type", "bytes", "digest", "refers_to"]

    def follow(block: pa.Table) -> pa.Table:
        nexts = dict(zip(block.column("at").to_pylist(), block.column("next").to_pylist(), strict=True))
        place, reached = block.column("entry")[0].as_py(), set()
        while place in nexts:
            reached.add(place)
            place = nexts[place]
        return block.filter(pa.array([at in reached for at in block.column("at").to_pylist()], pa.bool_())).select(records)

    return found.join(entries, ["file", "block"]).groupBy("file", "block").applyInArrow(
        follow, "record_id string, record_type string, bytes long, digest string, refers_to string")


def _entries(links: DataFrame) -> DataFrame:
    """``file, at`` of every place where the chain from the start of a file
    enters a block, by doubling the reach of the links."""
    places = links.select("file", "at")
    reached = links.filter("at = 0").select("file", "at")
    while True:
        step = links.withColumnRenamed("next", "then")
        more = reached.join(step, ["file", "at"]).select("file", F.col("then").alias("at")).join(
            places, ["file", "at"], "left_semi").checkpoint()
        if more.isEmpty():
            return reached
        reached = reached.union(more)
        links = links.select("file", F.col("at").alias("from"), F.col("next").alias("at")).join(
            step, ["file", "at"]).select("file", F.col("from").alias("at"), F.col("then").alias("next")).checkpoint()


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages of a data set, written as archives and read back: ``page_id,
    payload_bytes, payload_digest, record_type, refers_to``."""
    return archive_round_trip(spark.read.parquet(f"{folder}/pages.parquet"))


def archive_round_trip(pages: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Writes archives to the shared folder and returns what they hold."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    number = lambda name: F.regexp_extract(name, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return read_archives(pages.sparkSession, path, block_bytes).select(
        number("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", F.when(F.col("record_type") == "revisit", number("refers_to")).alias("refers_to"))
