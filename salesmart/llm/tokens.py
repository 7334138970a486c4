"""Token ids of whole texts, for use inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, filterfalse, pairwise
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = 0
MARKS = punctuation.encode()
#: Text that is split into words at once; no text is divided.
SLICE_BYTES = 8 << 20


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of text between white space.

    The tokenizer splits at white space first, so the ids of a text are those of
    its parts in a row. It also lower-cases, so A-Z are lowered before. Starts
    over at ``most`` parts.
    """

    most = 1_000_000
    #: Words that go through the tokenizer as one text. Its own memory of words
    #: is written once per text, which is slow for very long ones.
    group = 256

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, parts: list[bytes]) -> None:
        """Add the parts that are missing. Plain words go through the tokenizer
        in groups; the tokenizer splits off the marks that follow one."""
        if len(self) > self.most:
            self.clear()
        words, marked, others = set(), [], set()
        for part in filterfalse(self.__contains__, parts):
            word = part.rstrip(MARKS)
            # Normalizing can part a letter from its accent, which is no letter.
            if not normalize("NFC", word.decode("utf-8", "replace")).lower().isalpha():
                others.add(part)
                continue
            words.add(word)
            if len(word) < len(part):
                marked.append((part, word, part[len(word):]))
        others.update(marks for _, _, marks in marked)
        others = list(filterfalse(self.__contains__, others))
        groups = list(batched(filterfalse(self.__contains__, words), self.group))
        for group, ids in zip(groups, self._encode(map(b" ".join, groups)), strict=True):
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(group):
                coded = ids.tobytes()
                self.update(zip(group, map(coded.__getitem__, map(slice, [0, *ends], ends)), strict=False))
            else:
                others += group
        for part, found in zip(others, self._encode(others), strict=True):
            self[part] = found.tobytes()
        for part, word, marks in marked:
            self[part] = self[word] + self[marks]

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and the ids of all texts in a row, each
        text closed by one separator. NULL counts as empty."""
        texts = texts.cast(pa.binary()).fill_null(b"").view(pa.string())
        # Names of special tokens stand between <| and |> and keep their case.
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(lowered)
        words = split.flatten().dictionary_encode()
        parts = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        self.learn(parts)
        coded = [self[part] for part in parts]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        found = pa.array(coded, pa.large_binary()).take(words.indices)
        ids = np.frombuffer(b"" if not len(found) else found.buffers()[2], "<u4")
        ends = np.concatenate([[0], np.cumsum(sizes[words.indices.to_numpy()])])[split.offsets.to_numpy()]
        return np.diff(ends) + 1, np.insert(ids[:ends[-1]], ends[1:], SEPARATOR)

    def _encode(self, parts: Iterable[bytes]) -> Iterator[np.ndarray]:
        for some in batched(parts, 64):
            texts = [part.decode("utf-8", "replace") for part in some]
            for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                yield np.array(coded.ids, "<u4")


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``SLICE_BYTES`` of their ``text``."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist()
    for first, last in pairwise([0, *cuts, len(batch)]):
        if first < last:
            yield batch.slice(first, last - first)


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """One memory of words per Python worker, kept from task to task. A task has
    one core, so the tokenizer starts no threads."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(path)
