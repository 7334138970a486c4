"""Token shards hold every document, in the order of the permutation."""

import os
from collections import defaultdict

import numpy as np
import pytest

from salesmart.llm.token_shards import Layout, read_token_shards, training_slots, write_token_shards

TEXTS = [None, "", "Hello, world.", "word " * 900, "tab\tnew\nline", "same", "same"] + [f"text {i} " * (i % 40) for i in range(150)]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 1000, 4097])
def test_slots_are_a_permutation(count):
    slots = training_slots(np.arange(count), count, 7)
    assert sorted(slots.tolist()) == list(range(count))
    if count > 5:
        assert slots.tolist() != training_slots(np.arange(count), count, 8).tolist()
        assert slots[3:5].tolist() == training_slots(np.array([3, 4]), count, 7).tolist()


def test_documents_come_back_from_the_shards(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, layout = Tokenizer.from_file(path), Layout(32, 16)
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(TEXTS)], "doc_id long, text string, slot int")
    index = write_token_shards(docs, str(tmp_path / "out"), path, layout, 3).collect()
    records = {r.slot: np.frombuffer(r.ids, "<u2") for r in read_token_shards(spark, str(tmp_path / "out"), layout).collect()}
    assert sorted(records) == list(range(len(records)))
    assert all(len(x) == 32 and x[-1] == 0 for x in records.values())
    parts = defaultdict(list)
    for r in index:
        parts[r.doc_id].append((r.start, records[r.slot][r.offset:r.offset + r.length].tolist()))
    for i, text in enumerate(TEXTS):
        found = [x for _, ids in sorted(parts[i]) for x in ids]
        assert found == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert len(records) == -(-sum(r.length for r in index) // 31)

    later = {r.slot: r.ids for r in read_token_shards(spark, str(tmp_path / "out"), layout, 21).collect()}
    assert later == {slot: ids.tobytes() for slot, ids in records.items() if slot >= 21}


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    index = write_token_shards(docs, str(tmp_path / "twice"), path).collect()
    assert sorted((r.doc_id or 0, r.length) for r in index) == [(0, 2), (1, 3), (1, 3)]
    assert write_token_shards(docs.limit(0), str(tmp_path / "none"), path).collect() == []
    assert read_token_shards(spark, str(tmp_path / "none")).collect() == []
