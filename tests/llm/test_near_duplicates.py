"""Near-duplicate groups against a comparison of every two texts."""

import itertools
import random

import pytest

from salesmart.llm.near_duplicates import drop_near_duplicates, near_duplicates
from salesmart.llm.source_mix import mixed_documents
from salesmart.operators.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, node int"


def invented_texts():
    """Random words, copies with a few changed words, and odd texts; all made up."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", "  \n", "one", "One", "one two three four", "one two three four five", "x" * 5000]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(8, 150))]
        for changes in (0, 0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy).upper() if changes == 1 else "\t".join(copy))
    return texts


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in texts}


def test_groups_equal_those_of_all_pairs(spark):
    texts = {3 * i + 1: t for i, t in enumerate(invented_texts())}
    rows = [(i, t, "other", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[20:30], SCHEMA)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows) + 10
    assert set(map(tuple, found)) == brute_force(texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _, first in brute_force(texts) if first}


def test_one_row_of_each_text_stays_with_or_without_an_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    big = 2**60 + 1
    rows = [(big, a), (big, a), (None, a), (None, b), (None, b), (7, c), (7, d), (8, d)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = drop_near_duplicates(docs).checkpoint()
    expected = sorted([(big, a), (None, b), (7, c), (7, d)], key=str)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == expected
    mixed = mixed_documents(kept, spark.createDataFrame([("s", 1.0)], "source string, weight double"))
    assert sorted(((r.doc_id, r.text) for r in mixed.collect()), key=str) == expected


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("links", [[], [(1, 1)], [(2, 1), (3, 2), (9, 8), (8, 9)], [(i, i + 1) for i in range(40)]])
def test_components_are_named_by_their_smallest_node(spark, links):
    group = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(group.items())
