"""Packing tokenized documents into sequences by vector best-fit.

A document becomes its token ids and one separator. A document longer than a
sequence is cut into full pieces and a rest; all others stay whole. Pieces are
then dealt at random into groups of about ``GROUP_PIECES``, and each group packs
its own sequences, so the work spreads evenly and a group leaves at most a few
sequences open.

Within a group the pieces go in from the longest down. A sequence has three
capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Of the sequences that can take a piece under all three, the best fit
wins: the smallest weighted norm of what would be left, or the largest weighted
dot product of the piece's demand and what is free.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import ensure_checkpoint_dir
from salesmart.llm.tokens import text_slices, word_ids

GROUP_PIECES = 10_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each measure counts in the fit.

    With the defaults only the tokens can run out: as many documents as tokens
    fit, and the attention cost of one piece that fills the sequence.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


def token_pieces(docs: DataFrame, tokenizer: str, tokens: int = 2048) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece of every
    document. ``tokenizer`` is the path of a tokenizer file on each worker whose
    words end at white space. A NULL text counts as empty: one separator."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer)
        for batch in batches:
            owners, pieces, starts, lengths, sums = [], [], [], [], []
            for part in text_slices(batch):
                sizes, coded = ids.documents(part.column("text"))
                ends = np.cumsum(sizes)
                bounds = zip(part.column("doc_id").to_pylist(), (ends - sizes).tolist(), ends.tolist(), strict=True)
                for doc_id, first, last in bounds:
                    for piece, at in enumerate(range(first, last, tokens)):
                        held = coded[at:min(at + tokens, last)]
                        owners.append(doc_id)
                        pieces.append(piece)
                        starts.append(at - first)
                        lengths.append(len(held))
                        sums.append(zlib.crc32(held))
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence number of each piece; ``lengths`` must not increase.

    Sequences that cannot take even the shortest piece leave the search, so it
    looks at open ones only.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights) / capacity.limits()
    demands = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1)
    smallest = demands[-1] if len(demands) else None
    free = np.empty((len(lengths) + 1, 3), np.int64)
    names = np.empty(len(lengths) + 1, np.int64)
    opened = used = 0
    chosen = np.empty(len(lengths), np.int64)
    for i, demand in enumerate(demands):
        left = free[:used] - demand
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            if capacity.rule == "norm":
                at = fits[np.argmin(((left[fits] * weights) ** 2).sum(axis=1))]
            else:
                at = fits[np.argmax((free[fits] * weights * (demand * weights)).sum(axis=1))]
        else:
            at, opened, used = used, opened + 1, used + 1
            free[at], names[at] = limits, opened - 1
        free[at] -= demand
        chosen[i] = names[at]
        if (free[at] < smallest).any():
            used -= 1
            free[at], names[at] = free[used], names[used]
    return chosen


def pack(pieces: DataFrame, capacity: Capacity | None = None) -> DataFrame:
    """The pieces with ``sequence_id`` and their ``offset`` in that sequence.

    Offsets leave no gaps. A piece longer than a sequence is refused, and so is
    one whose attention cost alone is too high. An empty table gives no rows.
    """
    capacity = capacity or Capacity()
    ensure_checkpoint_dir(pieces.sparkSession)
    held = pieces.checkpoint()
    total, named = held.agg(F.count(F.lit(1)), F.count("doc_id")).first()
    groups, unnamed_groups = (max(1, -(-n // GROUP_PIECES)) for n in (named, total - named))
    # Pieces without a doc_id have groups of their own: pandas turns ids beside a missing one into floats.
    group = F.when(F.col("doc_id").isNotNull(), F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).otherwise(
        groups + F.pmod(F.monotonically_increasing_id(), F.lit(unnamed_groups)))
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="pack_group").sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        lengths = rows["length"].to_numpy(np.int64)
        if len(lengths) and (np.array([lengths[0], 1, lengths[0] ** 2]) > capacity.limits()).any():
            raise ValueError(f"a piece of {lengths[0]} tokens does not fit into an empty sequence")
        rows["sequence_id"] = best_fit(lengths, capacity) + (int(key[0]) << 32)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows

    return held.withColumn("pack_group", group).groupBy(
        "pack_group").applyInPandas(run, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents of a data set in sequences of at most 2048 tokens. The
    tokenizer file is by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenizes documents and packs them, one row per piece."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path))
