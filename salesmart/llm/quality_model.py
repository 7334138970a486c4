"""Quality classifier: an additive model with pairwise interactions.

The score of a text is a sum of table entries: one table per feature, indexed by
the feature's bin, and one per chosen pair of features, indexed by both bins. The
tables are learned by cyclic boosting: round after round, each feature in turn
gets a shallow tree fitted to what the others leave over, at a small learning
rate, so that the order of the features does not matter. Pairs come after the
single features, those with the largest remaining error first.

Learning takes a bounded sample of labelled texts (``SAMPLE``, smallest hashes
first) and runs on the Spark driver. Scoring runs over all texts in Arrow
batches as additions of looked-up values.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled texts that a model is fitted on at most.
SAMPLE = 20_000
#: A text whose score reaches this is predicted to be good.
GOOD = 0.7

FEATURES = ("words", "word_length", "symbols", "capitals", "digits", "exclamations", "full_stops",
            "distinct_words", "repeated_lines", "line_words", "stutter")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def text_features(text: bytes | None) -> tuple[float, ...]:
    """The ``FEATURES`` of a UTF-8 text; all are 0 without a word."""
    words = (text or b"").split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(text)

    def share(chars: bytes) -> float:
        return (size - len(text.translate(None, chars))) / n

    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        float(n), size / n, share(b"#*$%&|<>{}\\^~=_"), share(_CAPITALS), share(b"0123456789"),
        text.count(b"!") / n, text.count(b".") / n, len(set(words)) / n**0.75,
        1 - len(set(lines)) / len(lines), n / len(lines),
        sum(a == b for a, b in itertools.pairwise(words)) / n,
    )


@dataclass
class AdditiveModel:
    """Bin edges per feature and the learned tables."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of features."""
        bins = self.bins(values)
        total = np.full(len(values), self.intercept)
        for k, table in enumerate(self.single):
            total += table[bins[:, k]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(values: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 120, rate: float = 0.1,
        leaves: int = 3, interactions: int = 6) -> AdditiveModel:
    """Learn the tables from features and 0/1 labels.

    Without a row the score is one half everywhere; with a single label it
    leans to that label.
    """
    if not len(values):
        return AdditiveModel([np.empty(0)] * len(FEATURES))
    steps = np.linspace(0, 1, bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(column, steps)) for column in values.T])
    rate_good = (labels.sum() + 0.5) / (len(labels) + 1)
    model.intercept = float(np.log(rate_good / (1 - rate_good)))
    model.single = [np.zeros(len(e) + 1) for e in model.edges]
    cells = model.bins(values)
    total = np.full(len(labels), model.intercept)
    for _ in range(rounds):
        for k, table in enumerate(model.single):
            step = rate * _tree(cells[:, k], len(table), total, labels, leaves)
            table += step
            total += step[cells[:, k]]

    coarse = [np.arange(len(e) + 1) * 8 // (len(e) + 1) for e in model.edges]
    halves = [c[cells[:, k]] for k, c in enumerate(coarse)]
    chosen = sorted(itertools.combinations(range(len(coarse)), 2),
                    key=lambda p: -_gain(8 * halves[p[0]] + halves[p[1]], total, labels))[:interactions]
    small = {pair: np.zeros(64) for pair in chosen}
    for _ in range(rounds // 2):
        for (i, j), table in small.items():
            at = 8 * halves[i] + halves[j]
            slope, curve = _sums(at, 64, total, labels)
            step = rate * slope / (curve + 5)
            table += step
            total += step[at]
    model.pairs = {(i, j): t.reshape(8, 8)[np.ix_(coarse[i], coarse[j])] for (i, j), t in small.items()}
    return model


def _sums(cells: np.ndarray, n: int, total: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per cell: the sum of the residuals and of their weights."""
    chance = 1 / (1 + np.exp(-total))
    return np.bincount(cells, labels - chance, n), np.bincount(cells, chance * (1 - chance), n)


def _gain(cells: np.ndarray, total: np.ndarray, labels: np.ndarray) -> float:
    slope, curve = _sums(cells, 64, total, labels)
    return float((slope**2 / (curve + 5)).sum())


def _tree(cells: np.ndarray, n: int, total: np.ndarray, labels: np.ndarray, leaves: int) -> np.ndarray:
    """A tree over the bins of one feature, as a value per bin: the ranges are
    split where it lowers the error most, until there are ``leaves``."""
    slope, curve = (np.concatenate([[0], np.cumsum(x)]) for x in _sums(cells, n, total, labels))

    def worth(a: int, b: np.ndarray | int) -> np.ndarray:
        return (slope[b] - slope[a]) ** 2 / (curve[b] - curve[a] + 1)

    cuts = [0, n]
    for _ in range(leaves - 1):
        best = (1e-9, 0)
        for a, b in itertools.pairwise(cuts):
            if b - a > 1:
                inner = np.arange(a + 1, b)
                gains = worth(a, inner) + (slope[b] - slope[inner]) ** 2 / (curve[b] - curve[inner] + 1) - worth(a, b)
                best = max(best, (float(gains.max()), int(inner[gains.argmax()])))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    value = np.empty(n)
    for a, b in itertools.pairwise(cuts):
        value[a:b] = (slope[b] - slope[a]) / (curve[b] - curve[a] + 1)
    return value


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept from training: one id in four."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """A model of ``labels(doc_id, quality)`` from the texts of ``docs``.

    Labels that are NULL or held out are not read; of the others at most
    ``sample`` take part, chosen by a hash of the id.
    """
    known = labels.filter(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The sample bounds the labels, so they go to the texts.
    known_texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = _features(known_texts, "quality int").toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    values = np.stack([rows[name].to_numpy() for name in FEATURES], axis=1)[order]
    return fit(values, rows["quality"].to_numpy()[order].astype(float))


def _features(docs: DataFrame, extra: str) -> DataFrame:
    kept = [x.split()[0] for x in extra.split(",")]
    columns = [f"{name} double" for name in FEATURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_features(x.as_py()) for x in batch.column("text")], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(batch.column(k).cast(pa.int32()) for k in kept), *map(pa.array, found.T)],
                ["doc_id", *kept, *FEATURES])

    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        run, ", ".join(["doc_id long", extra, *columns]))


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    A NULL or empty text is scored as one without words. Repeated rows are
    scored each; labels, language and source play no part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_features(x.as_py()) for x in batch.column("text")], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(found), pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a data set, learned from its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
