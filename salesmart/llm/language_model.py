"""Log probabilities of texts under a word-pair model in a Bloom filter.

The filter holds how often each pair of neighbouring tokens was seen, on a log
scale: a pair seen ``n`` times is entered once for each power of two up to ``n``. A
scorer asks for the entries in turn until one is missing, which gives the count to
within a factor of two. A wrong hit can only raise a count, by one step in most
cases. Probabilities are smoothed towards the single tokens, whose counts are exact:

    p(w | v) = (n(v w) + PRIOR * p(w)) / (n(v) + PRIOR),   p(w) = (n(w) + 1) / (N + V + 1)

with ``N`` tokens in all, ``V`` of them distinct. The model covers all training texts,
so it grows with them. It is built in pieces by the tasks and broadcast in segments of
a fixed size, with one pass over the texts for each. Both halves of the fraction are
sums of logarithms, and each belongs to one piece, so the passes simply add up.

Tokens are the words between ASCII white space, A-Z lower-cased, and one end per text,
which also stands before the first word. They are known by 64-bit hashes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import scratch_path

#: Weight of the single-token probability, in tokens.
PRIOR = 500.0
#: Bits of the filter per entry.
ENTRY_BITS = 12
#: Bytes of the model that are broadcast at once.
SEGMENT_BYTES = 128 << 20
#: Training tokens per piece of the model.
PIECE_TOKENS = 2_000_000
#: A token with at least this share of all tokens is frequent. There can be no more
#: than a million of them, so every segment has their counts.
FREQUENT = 2.0**-20

END = b""
_CHUNK_BYTES = 2 << 20
_STEP, _MIX = np.array([0x9E3779B97F4A7C15]), np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class TokenCodes(dict):
    """Numbers for the tokens that a task meets, with their hashes; starts over
    when it holds ``most``."""

    most = 200_000

    def __init__(self) -> None:
        self.hashes = array("Q")

    def __missing__(self, token: bytes) -> int:
        self.hashes.append(xxhash.xxh3_64_intdigest(token))
        code = self[token] = len(self)
        return code

    def read(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all texts in a row, and where each text begins."""
        tokens, starts = [], []
        for text in texts:
            starts.append(len(tokens))
            tokens += (text or b"").lower().split()
            tokens.append(END)
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens)), np.array(starts, np.int64)

    def start_over(self) -> None:
        self.clear()
        self.hashes = array("Q")


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts of a batch in runs of about ``_CHUNK_BYTES``, each with its first row."""
    held, size, first = [], 0, 0
    for i, text in enumerate(batch.column("text")):
        held.append(text.as_py())
        size += len(held[-1] or b"")
        if size >= _CHUNK_BYTES:
            yield first, held
            held, size, first = [], 0, i + 1
    if held:
        yield first, held


def _pairs(hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """The hash of each token together with the one before it."""
    before = np.concatenate([[end], codes[:-1]])
    before[starts] = end
    mixed = hashes[before] * _STEP + hashes[codes]
    mixed ^= mixed >> _HALF
    return mixed * _MIX


def _slots(pairs: np.ndarray, level: int, sizes: np.ndarray | np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Where the entry of a pair for a level stands: a 64-bit word and four bits of it."""
    mixed = pairs + np.uint64(level) * _STEP
    mixed = (mixed ^ (mixed >> _HALF)) * _MIX
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros(len(pairs), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return ((mixed >> _HALF) * sizes >> _HALF).astype(np.int64), bits


def build_filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter of distinct pairs with their counts, as 64-bit words."""
    levels = np.frexp(counts.astype(float))[1]
    words = np.zeros(1 + int(levels.sum()) * ENTRY_BITS // 64, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at, bits = _slots(pairs[levels >= level], level, np.uint64(len(words)))
        np.bitwise_or.at(words, at, bits)
    return words


@dataclass
class Segment:
    """What one pass over the texts needs: the filters of the pieces from ``first``
    on, the counts of their tokens and those of the frequent ones."""

    first: int
    pieces: int
    filters: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray

    def holds(self, places: np.ndarray) -> np.ndarray:
        piece = _piece(places, self.pieces)
        return (piece >= self.first) & (piece < self.first + len(self.offsets) - 1)

    def token_counts(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.tokens, hashes), max(0, len(self.tokens) - 1))
        return np.where(self.tokens[at] == hashes, self.counts[at], 0) if len(self.tokens) else np.zeros(len(hashes), np.int64)

    def pair_counts(self, pairs: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Counts of pairs whose pieces the segment holds, by repeated probes."""
        piece = _piece(places, self.pieces) - self.first
        offsets, sizes = self.offsets[piece], (self.offsets[piece + 1] - self.offsets[piece]).astype(np.uint64)
        levels, left, level = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), 0
        while len(left):
            level += 1
            at, bits = _slots(pairs[left], level, sizes[left])
            left = left[self.filters[offsets[left] + at] & bits == bits]
            levels[left] = level
        # The middle of the range from one power of two to the next.
        return np.where(levels > 0, np.floor(2.0 ** (levels - 0.5)), 0)


def _piece(places: np.ndarray, pieces: int) -> np.ndarray:
    return ((places >> _HALF) % np.uint64(pieces)).astype(np.int64)


def _is_in(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(sorted_hashes):
        return np.zeros(len(hashes), bool)
    return sorted_hashes[np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)] == hashes


def _numbers(table: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    return table.column(name).to_numpy().astype(np.int64).view(kind)


@dataclass
class LanguageModel:
    """A trained model: two tables, and the totals of the training tokens."""

    tokens: DataFrame
    filters: DataFrame
    total: int
    distinct: int
    pieces: int
    segments: int
    frequent: np.ndarray

    def segment(self, number: int) -> Segment:
        first, last = (self.pieces * i // self.segments for i in (number, number + 1))
        piece = F.shiftrightunsigned("token", 32) % self.pieces
        held = self.tokens.filter(piece.between(first, last - 1) | (F.col("n") >= FREQUENT * self.total)).toArrow()
        tokens, counts = _numbers(held, "token", np.uint64), _numbers(held, "n")
        order = np.argsort(tokens)
        filters = [np.empty(0, np.uint64)] * (last - first)
        for row in self.filters.filter(F.col("piece").between(first, last - 1)).toLocalIterator():
            filters[row["piece"] - first] = np.frombuffer(row["filter"], np.uint64)
        # A piece without any pair has one empty word, so that every probe finds a place.
        filters = [x if len(x) else np.zeros(1, np.uint64) for x in filters]
        return Segment(first, self.pieces, np.concatenate(filters), np.cumsum([0, *map(len, filters)]),
                       tokens[order], counts[order], self.frequent)


def train(docs: DataFrame) -> LanguageModel:
    """A model of all texts of ``docs(text)``. A NULL text counts as empty: one end."""
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    path = scratch_path(spark, "language-model")
    texts.mapInArrow(_count_tokens, "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n")).write.parquet(f"{path}/tokens")
    tokens = spark.read.parquet(f"{path}/tokens")
    total, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = np.sort(_numbers(tokens.filter(F.col("n") >= FREQUENT * total).select("token").toArrow(), "token", np.uint64))
    pieces = max(1, -(-total // PIECE_TOKENS))

    def build(rows: pa.Table) -> pa.Table:
        pairs, counts = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in (("pairs", "<u8"), ("counts", "<u4")))
        pairs, where = np.unique(pairs, return_inverse=True)
        found = build_filter(pairs, np.bincount(where, counts))
        return pa.table({"piece": rows.column("piece").slice(0, 1), "filter": pa.array([found.tobytes()], pa.binary())})

    texts.mapInArrow(_pair_counter(frequent, pieces), "piece int, pairs binary, counts binary").groupBy("piece").applyInArrow(
        build, "piece int, filter binary").write.parquet(f"{path}/filters")
    filters = spark.read.parquet(f"{path}/filters")
    size = (filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0) + 16 * distinct
    return LanguageModel(tokens, filters, total, distinct, pieces, min(pieces, -(-size // SEGMENT_BYTES) or 1), frequent)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, counts = TokenCodes(), np.empty(0, np.int64)

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(codes.hashes, np.uint64).view(np.int64)), pa.array(counts)], ["token", "n"])

    for batch in batches:
        for _, texts in _chunks(batch):
            found = np.bincount(codes.read(texts)[0], minlength=len(codes))
            found[:len(counts)] += counts
            counts = found
            if len(codes) > codes.most:
                yield counted()
                codes.start_over()
                counts = np.empty(0, np.int64)
    yield counted()


def _pair_counter(frequent: np.ndarray, pieces: int):
    """Counts the pairs of a task and says which piece each belongs to: that of its
    last token, or, as frequent tokens end very many pairs, one of its own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = TokenCodes()
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            """One row for each piece, with all of its pairs in packed numbers."""
            pairs, places = map(np.concatenate, zip(*held, strict=True))
            held.clear()
            pairs, first, n = np.unique(pairs, return_index=True, return_counts=True)
            piece = _piece(places[first], pieces)
            order = np.argsort(piece, kind="stable")
            found, starts = np.unique(piece[order], return_index=True)
            packed = [[x.tobytes() for x in np.split(y[order].astype(kind), starts[1:])] for y, kind in ((pairs, "<u8"), (n, "<u4"))]
            return pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), *(pa.array(x, pa.binary()) for x in packed)], ["piece", "pairs", "counts"])

        for batch in batches:
            for _, texts in _chunks(batch):
                if len(codes) > codes.most:
                    codes.start_over()
                end = codes[END]
                tokens, starts = codes.read(texts)
                hashes = np.array(codes.hashes, np.uint64)
                pairs = _pairs(hashes, tokens, starts, end)
                held.append((pairs, np.where(_is_in(frequent, hashes)[tokens], pairs, hashes[tokens])))
                if sum(len(x) for x, _ in held) >= PIECE_TOKENS:
                    yield counted()
        if held:
            yield counted()

    return count


_SUMS = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents' columns besides ``text``, with ``n_tokens``, ``n_known`` (tokens
    seen in training), ``base_score`` (log10 probability by single tokens) and ``score``
    (by the model). A NULL text counts as empty; repeated rows are scored each. Columns
    of ``docs`` with these four names are replaced.
    """
    spark = docs.sparkSession
    key = F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("scored_text")
    texts = docs.select(key, F.col("text").cast("binary").alias("text"))
    path = scratch_path(spark, "text-scores")
    for number in range(model.segments):
        segment = spark.sparkContext.broadcast(model.segment(number))
        texts.mapInArrow(_scorer(segment, model.total, model.distinct),
                         ", ".join(["scored_text string", *map(" ".join, _SUMS.items())])).write.mode("append").parquet(path)
        segment.unpersist()
    # Each pass has a row for every copy of a text, and copies have equal sums.
    copies = F.count(F.lit(1)) / model.segments
    sums = spark.read.parquet(path).groupBy("scored_text").agg(
        *((F.sum(name) / copies).cast(kind).alias(name) for name, kind in _SUMS.items()))
    kept = [F.col(c) for c in docs.columns if c not in ("text", *_SUMS)]
    return docs.select(F.struct(*kept).alias("document"), key).join(sums, "scored_text").select("document.*", *_SUMS)


def _scorer(broadcast, total: int, distinct: int):
    """Sums up for each text what one segment knows about it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment: Segment = broadcast.value
        codes, counts = TokenCodes(), np.empty(0, np.int64)
        for batch in batches:
            for first, texts in _chunks(batch):
                if len(codes) > codes.most:
                    codes.start_over()
                    counts = np.empty(0, np.int64)
                end = codes[END]
                tokens, starts = codes.read(texts)
                hashes = np.array(codes.hashes, np.uint64)
                counts = np.concatenate([counts, segment.token_counts(hashes[len(counts):])])
                chance = (counts + 1) / (total + distinct + 1)
                own = segment.holds(hashes)
                pairs = _pairs(hashes, tokens, starts, end)
                places = np.where(_is_in(segment.frequent, hashes)[tokens], pairs, hashes[tokens])
                here = np.flatnonzero(segment.holds(places))
                seen = np.minimum(segment.pair_counts(pairs[here], places[here]), counts[tokens[here]])
                upper = np.zeros(len(tokens))
                upper[here] = np.log10(seen + PRIOR * chance[tokens[here]])
                sums = [
                    own[tokens].astype(np.int64), (own & (counts > 0))[tokens].astype(np.int64),
                    np.where(own, np.log10(chance), 0)[tokens],
                    # Every token is followed by one, the end by the first word.
                    upper - np.where(own, np.log10(counts + PRIOR), 0)[tokens]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("scored_text").slice(first, len(texts)), *(pa.array(np.add.reduceat(x, starts)) for x in sums)],
                    ["scored_text", *_SUMS])

    return run


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one id in seven. Documents
    without an id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents of a data set, learned from six in seven."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", held_out().alias("held_out"), "text")
    model = train(docs.filter("NOT held_out"))
    return score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
