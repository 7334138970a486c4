"""Line-first quality rules.

Every line of a text is judged on its own: lines of symbols, shouting,
navigation and boilerplate fail. Failing lines are removed, and a document that
loses more than ``MOST_LOST`` of its words is rejected. Two checks on the whole
text come first: too few words, and too many words in repeated passages.

Words are what stands between ASCII white space. The counts run on UTF-8 bytes,
one text at a time, so a task holds one Arrow batch of texts at most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import compress
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A text with fewer words is rejected.
LEAST_WORDS = 20
#: Largest percentage of words in 8-word passages that occur twice or more.
MOST_REPEATED = 30
PASSAGE_WORDS = 8
#: Largest share of a text's words that may stand in removed lines.
MOST_LOST = 0.5

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))
_ENDS = (".", "!", "?", ":", ";", '"', "'", ")", "]", "…", "”", "»", "。", "！", "？", "؟", "।")
_BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
    r"|lorem ipsum|sign up for our|click here|back to top|share on (?:facebook|twitter)", re.I)
_MENU = re.compile(r"\s[|»>•·/]\s")


def line_fails(raw: bytes, parts: list[bytes]) -> bool:
    """Whether a line, given as UTF-8 and as its words, is markup, shouting,
    stutter, a menu or boilerplate rather than text."""
    words, line = len(parts), raw.decode("utf-8", "replace")
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    if symbols > 0.5 * words:
        return True
    upper = len(raw) - len(raw.translate(None, _UPPER))
    if words >= 5 and upper > 3 * (len(raw) - len(raw.translate(None, _LOWER))):
        return True
    if words >= 5 and sum(map(eq, parts, parts[1:])) > words // 2:
        return True
    if len(_MENU.findall(line)) >= max(2, words // 4):
        return True
    if words <= 40 and _BOILERPLATE.search(line):
        return True
    return 3 <= words <= 6 and not line.rstrip().endswith(_ENDS) and line.istitle()


def repeated_words(words: list[bytes]) -> int:
    """Words in 8-word passages that occur at least twice in the text.

    Only passages made of repeated words alone can repeat, so most of a text
    is ruled out by its word counts.
    """
    n = len(words)
    if n <= PASSAGE_WORDS:
        return 0
    often = {w for w, k in Counter(words).items() if k > 1}
    if len(often) < 1:
        return 0
    flags = np.fromiter(map(often.__contains__, words), bool, n)
    sums = np.concatenate([[0], np.cumsum(flags)])
    starts = np.flatnonzero(sums[PASSAGE_WORDS:] - sums[:-PASSAGE_WORDS] == PASSAGE_WORDS)
    if len(starts) < 2:
        return 0
    passages = [tuple(words[i:i + PASSAGE_WORDS]) for i in starts.tolist()]
    counts = Counter(passages)
    edge = np.zeros(n + 1, np.int64)
    for i, passage in zip(starts.tolist(), passages, strict=True):
        if counts[passage] > 1:
            edge[i] += 1
            edge[i + PASSAGE_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def judge(text: str | None) -> tuple[int, int, int, int, int, bool, bool, str | None]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept`` and the text without its failing lines."""
    if text is None:
        return 0, 0, 0, 0, 0, True, False, None
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n_words = len(words)
    word_chars = len(text) - (len(raw) - len(raw.translate(None, _SPACE)))
    n_symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    lines = raw.split(b"\n")
    parts = [line.split() for line in lines]
    filled = [line for line, held in zip(lines, parts, strict=True) if held]
    n_repeat = repeated_words(words)
    failed = n_words < LEAST_WORDS or 100 * n_repeat > MOST_REPEATED * n_words
    good = [not held or not line_fails(line, held) for line, held in zip(lines, parts, strict=True)]
    lost = sum(len(held) for held, ok in zip(parts, good, strict=True) if not ok)
    cleaned = text if all(good) else b"\n".join(compress(lines, good)).decode("utf-8", "replace")
    kept = not failed and lost <= MOST_LOST * n_words
    return n_words, word_chars, n_symbols, len(filled) - len(set(filled)), n_repeat, failed, kept, cleaned


_VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    A NULL or empty text has no words and is rejected. Repeated rows are
    judged each, and columns besides ``doc_id`` and ``text`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(x.as_py())[:7] for x in batch.column("text")]
            columns = list(zip(*found, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 *(pa.array(c, pa.bool_()) for c in columns[5:])],
                ["doc_id", *(x.split()[0] for x in _VERDICT.split(", "))])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_VERDICT}")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines.

    Columns stay as they are; ``n_chars``, where there is one, follows the text.
    """
    at, names = docs.columns.index("text"), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(x.as_py())[6:] for x in batch.column(at)]
            cleaned = pa.array([text for _, text in found], batch.column(at).type)
            kept = pa.array([ok for ok, _ in found], pa.bool_())
            yield batch.set_column(at, names[at], cleaned).filter(kept)

    passed = docs.mapInArrow(run, docs.schema)
    if "n_chars" in names:
        passed = passed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return passed


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all documents of a data set."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
