"""Token files in training order: fixed-size records that are read in a row.

The documents' token ids, each document closed by a separator, form one long
stream that is cut into sequences. A keyed permutation gives every sequence its
slot in the training order: a Feistel network over the next power of four,
walked on until it lands below the number of sequences. It needs no table of
random numbers and no global sort, and any slot can be computed on its own.

Slot ``s`` is record ``s % shard_sequences`` of shard ``s // shard_sequences``.
Records have a fixed size, so a reader that stopped at a slot goes on there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.config import scratch_path
from salesmart.llm.tokens import text_slices, word_ids

ROUNDS = 6
ID_BYTES = 2
#: Records that a reader takes from a shard at once.
BLOCK_RECORDS = 1024
#: Closes every record; as an id it is the separator.
_RECORD_END = "\0" * ID_BYTES


@dataclass(frozen=True)
class Layout:
    """Sizes of the files: token ids per sequence, the closing separator
    included, and sequences per shard. The defaults make shards of 64 MiB."""

    tokens: int = 2048
    shard_sequences: int = 16_384

    @property
    def content(self) -> int:
        return self.tokens - 1


def training_slots(sequences: np.ndarray, count: int, seed: int) -> np.ndarray:
    """The slot of each sequence number; a permutation of ``0 .. count - 1``."""
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS, np.uint64)
    slots = sequences.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for key in keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[walking] = (left << half) | right
        walking = walking[slots[walking] >= count]
    return slots.astype(np.int64)


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, layout: Layout | None = None,
                       seed: int = 0) -> DataFrame:
    """Write ``docs(doc_id, text)`` to new folders ``shards`` and ``index`` under
    ``path`` and return the index: ``doc_id, start, length, slot, offset``.

    An index row says that ``length`` ids of a document, from its id ``start``
    on, stand in the sequence at ``slot`` from ``offset`` on. Ids are unsigned
    16-bit little-endian; ``tokenizer`` is the path of a tokenizer file on each
    worker, whose ids must fit. The last sequence is filled up with separators.

    A NULL or empty text is one separator. Repeated rows are written each, a
    NULL ``doc_id`` stays NULL, other columns are ignored, and an empty table
    gives an empty index and no shard. The documents stand in the stream as
    Spark reads them: equal files and read settings give equal shards.
    """
    layout, spark = layout or Layout(), docs.sparkSession
    folder = scratch_path(spark, "token-ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, task, place = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch):
                lengths, coded = ids.documents(part.column("text"))
                if int(coded.max()) >= 1 << 8 * ID_BYTES:
                    raise ValueError("the tokenizer has ids that do not fit into 16 bits")
                ends = np.cumsum(lengths)
                bounds = pa.array(ID_BYTES * np.concatenate([[0], ends])).cast(pa.int32())
                held = pa.Array.from_buffers(
                    pa.binary(), len(part), [None, bounds.buffers()[1], pa.py_buffer(coded.astype("<u2"))])
                places = place + ends - lengths
                place += int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(part), task, np.int64)), pa.array(places),
                     pa.array(lengths), held],
                    ["doc_id", "task", "place", "length", "ids"])

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        encode, "doc_id long, task long, place long, length long, ids binary").write.option("compression", "zstd").parquet(folder)
    coded = spark.read.parquet(folder)

    # One row per task that read documents, however many documents there are.
    tasks = coded.groupBy("task").agg(F.sum("length").alias("size"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tasks.select("task", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    total = tasks.agg(F.sum("size")).first()[0] or 0
    placed = coded.join(F.broadcast(offsets), "task").withColumn("place", F.col("place") + F.col("before"))

    cut = _cutter(total, layout, seed)
    placed.select("doc_id", "place", "length").mapInArrow(
        cut, "doc_id long, start long, length long, slot long, offset long").write.parquet(f"{path}/index")
    shard = F.floor(F.col("slot") / layout.shard_sequences)
    shards = max(1, -(-total // (layout.content * layout.shard_sequences)))
    (
        placed.select("place", "length", "ids").mapInArrow(cut, "slot long, offset long, ids binary")
        .repartitionById(shards, shard.cast("int"))
        .sortWithinPartitions("slot", "offset")
        .mapInArrow(_joiner(layout), "slot long, ids binary")
        .select(shard.alias("shard"), "slot", F.col("ids").cast("string").alias("value"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", "value")
        .write.partitionBy("shard").option("lineSep", _RECORD_END).text(f"{path}/shards")
    )
    return spark.read.parquet(f"{path}/index")


def _cutter(total: int, layout: Layout, seed: int):
    """Cuts documents where sequences end, and gives each part its slot. Rows
    with ``ids`` give the parts' ids, others say which document they are of."""
    content, count = layout.content, -(-total // layout.content)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, lengths = (batch.column(name).to_numpy() for name in ("place", "length"))
            first, last = places // content, (places + lengths - 1) // content
            parts = last - first + 1
            row = np.repeat(np.arange(len(batch)), parts)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts) + first[row]
            begin = np.maximum(places[row], sequence * content)
            end = np.minimum((places + lengths)[row], (sequence + 1) * content)
            start, offset = begin - places[row], begin - sequence * content
            slot = training_slots(sequence, count, seed)
            if "ids" not in batch.schema.names:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (start, end - begin, slot, offset))],
                    ["doc_id", "start", "length", "slot", "offset"])
                continue
            texts = batch.column("ids").to_pylist()
            ids = [texts[i][ID_BYTES * a:ID_BYTES * (a + n)]
                   for i, a, n in zip(row.tolist(), start.tolist(), (end - begin).tolist(), strict=True)]
            for i in np.flatnonzero(end == total):
                ids[i] = ids[i].ljust(ID_BYTES * (content - int(offset[i])), b"\0")
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot), pa.array(offset), pa.array(ids, pa.binary())], ["slot", "offset", "ids"])

    return cut


def _joiner(layout: Layout):
    """Joins the parts of sequences, which come in order, to whole sequences."""
    size = ID_BYTES * layout.content

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, slots = b"", []
        for batch in batches:
            slots += batch.column("slot").to_numpy()[batch.column("offset").to_numpy() == 0].tolist()
            held = b"".join([rest, *batch.column("ids").to_pylist()])
            whole = len(held) // size
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots[:whole], pa.int64()),
                 pa.array([held[i * size:(i + 1) * size] for i in range(whole)], pa.binary())], ["slot", "ids"])
            rest, slots = held[whole * size:], slots[whole:]

    return join


def read_token_shards(spark: SparkSession, path: str, layout: Layout | None = None, first_slot: int = 0) -> DataFrame:
    """``slot, ids`` of the sequences from ``first_slot`` on; ``ids`` holds all
    ids of a record. Shards before that slot are not opened, and a task reads
    its shards in blocks, whatever their size."""
    layout = layout or Layout()
    files = spark.read.format("binaryFile").load(f"{path}/shards")
    if "shard" not in files.columns:  # No document, no shard.
        return spark.createDataFrame([], "slot long, ids binary")
    size = ID_BYTES * layout.tokens

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, name in zip(batch.column("shard").to_pylist(), batch.column("path").to_pylist(), strict=True):
                slot = max(first_slot, shard * layout.shard_sequences)
                with _open(name) as file:
                    file.seek(size * (slot - shard * layout.shard_sequences))
                    while held := file.read(size * BLOCK_RECORDS):
                        ids = [held[at:at + size] for at in range(0, len(held), size)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(range(slot, slot + len(ids)), pa.int64()), pa.array(ids, pa.binary())], ["slot", "ids"])
                        slot += len(ids)

    return files.filter(F.col("shard") >= first_slot // layout.shard_sequences).select(
        F.col("shard").cast("long"), "path").mapInArrow(records, "slot long, ids binary")


def _open(name: str) -> pa.NativeFile:
    """A file of any storage that Arrow knows: local or shared folders, HDFS, S3
    and the like."""
    if name.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + name.removeprefix("file:").lstrip("/"))
    storage, path = fs.FileSystem.from_uri(name)
    return storage.open_input_file(path)


def documents_in_training_order(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents of a data set as token shards, reads them back and
    returns where each document stands: the index, with the CRC-32 of the
    record as read. The tokenizer file is by default ``word_bpe_49k.json`` in
    ``$TOKENIZER_DIR``."""
    path = scratch_path(spark, "token-shards")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    index = write_token_shards(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    records = read_token_shards(spark, path).select("slot", F.crc32("ids").alias("record_crc32"))
    return index.join(records, "slot").select("doc_id", "start", "length", "slot", "offset", "record_crc32")
