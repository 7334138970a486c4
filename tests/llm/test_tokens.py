"""Token ids of slices of texts equal those of the tokenizer for each text."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesmart.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: All made up.
TEXTS = [
    None, "", " ", "\n\tHello,  World. \r\n", "it's they'LL 's 12.5 a1b2 (see) end!!, ...", "<|endoftext|> a<|ENDOFTEXT|> <|endoftext|>.",
    "İ, ANKARAİ. क़, क़.", "Été, été. ΣΣ, σΣ", "a b c\x85d, \x1c,",
    "日本語。 नमस्ते, \U0001f600!", "word " * 700, "x" * 3000 + ".",
]


def expected(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.SEPARATOR] for text in texts]


def coded(words, texts):
    lengths, ids = words.documents(texts)
    return [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]


@pytest.mark.parametrize("first", [0, 3])
def test_ids_are_those_of_the_tokenizer(first):
    words, texts = tokens.WordIds(PATH), pa.array(TEXTS, pa.string()).cast(pa.binary())
    for _ in range(2):
        assert coded(words, texts[first:]) == expected(TEXTS[first:])


def test_a_word_goes_through_the_tokenizer_once_per_slice_of_texts(monkeypatch):
    """Long runs of texts share their words, even when the memory starts over."""
    monkeypatch.setattr(tokens.WordIds, "most", 0)
    words, seen = tokens.WordIds(PATH), []
    encode = words._encode
    monkeypatch.setattr(words, "_encode", lambda parts: encode([seen.append(x) or x for x in parts]))
    batch = pa.record_batch({"text": pa.array([b"alpha beta, gamma!!"] * 1000 + [None])})
    slices = list(tokens.text_slices(batch))
    assert [len(x) for x in slices] == [1001]
    assert coded(words, slices[0].column("text")) == expected(["alpha beta, gamma!!"]) * 1000 + [[tokens.SEPARATOR]]
    assert sorted(b" ".join(seen).split()) == [b"!!", b",", b"alpha", b"beta", b"gamma"]


def test_slices_hold_every_row_once(monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 10)
    texts = [b"x" * n for n in (0, 4, 4, 4, 35, 1, 0, 9, 9)] + [None]
    batch = pa.record_batch({"text": pa.array(texts)})
    slices = [x.column("text").to_pylist() for x in tokens.text_slices(batch)]
    assert [x for part in slices for x in part] == texts
    assert len(slices) > 3 and all(sum(len(x or b"") for x in part[1:]) < 10 for part in slices)
    assert list(tokens.text_slices(batch[:0])) == []
