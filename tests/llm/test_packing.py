"""Packed sequences hold every token of every document once."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from salesmart.llm.packing import Capacity, best_fit, pack, pack_texts

TEXTS = [None, "", "Hello, world. It's FINE", "a<|endoftext|>b <|EndOfText|>", "é É ß İ ΟΔΟΣ. naïve é", "3.14, x.. (y),",
         "word " * 5000, "tab\tnew\nline em nb", "12-34 #tag @you can't we'LL"] + [f"text {i} " * (i % 90) for i in range(200)]


def test_pieces_hold_the_tokens_in_order(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    found = pack_texts(docs).collect()
    held, pieces = defaultdict(list), defaultdict(int)
    for r in found:
        ids = np.array([*tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert r.start == 2048 * r.piece and r.length == len(ids[r.start:r.start + 2048])
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + 2048].tobytes())
        held[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id] += r.length
    assert len(pieces) == len(TEXTS)
    for parts in held.values():
        assert [a for a, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 2048
    assert len(held) <= -(-sum(r.length for r in found) // 2048) + 1
    assert pack_texts(docs.limit(0)).collect() == []


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.sort(np.random.default_rng(2).integers(1, 60, 500))[::-1]
    capacity = Capacity(100, 5, 4000, (1, 0.5, 0.5), rule)
    chosen = best_fit(lengths, capacity)
    for name in range(chosen.max() + 1):
        inside = lengths[chosen == name]
        assert 0 < len(inside) <= 5 and inside.sum() <= 100 and (inside**2).sum() <= 4000


def test_a_piece_beyond_the_capacity_is_refused(spark):
    pieces = spark.createDataFrame([(1, 0, 101)], "doc_id long, piece int, length long")
    with pytest.raises(Exception, match="does not fit"):
        pack(pieces, Capacity(100)).collect()
