"""Counts of the quality rules against plain loops; the texts are made up."""

import re

from salesmart.llm.line_rules import clean_documents, quality_verdicts

GOOD = "This line holds a plain sentence that ends as it should.\n" \
       "Another one follows with quite different words, so nothing is repeated here."
TEXTS = [
    None, "", " \n\t", "too short", GOOD, GOOD + "\nHome | News | About | Contact | Help",
    "a b c d e f g h i " * 3 + GOOD, "Buy*** now### it&&& is%%% cheap$$$ " * 5 + "\nfine words.",
    "\n".join(["same line here again"] * 4 + [GOOD]), "w x y\x1cz " + GOOD, "word " * 30_000, "é😀 " + GOOD,
    "WE SHOUT ALL OF THIS AND DO NOT STOP SHOUTING " * 3 + "\nend.",
]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {w for w in windows if windows.count(w) > 1} if len(set(words)) > 5 else set(windows if len(windows) > 1 else [])
    covered = {i + k for i, w in enumerate(windows) if w in again for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_counts_equal_plain_loops(spark):
    rows = [(i, t, True) for i, t in enumerate(TEXTS)]
    found = quality_verdicts(spark.createDataFrame(rows + rows[:2], "doc_id long, text string, kept boolean")).collect()
    assert len(found) == len(rows) + 2
    assert {r.doc_id: tuple(r)[1:7] for r in found} == {i: counts(t) for i, t, _ in rows}
    assert {r.doc_id for r in found if r.kept} == {4, 5, 9, 11}


def test_failing_lines_and_documents_go(spark):
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(TEXTS)], "doc_id long, n_chars long, text string")
    kept = {r.doc_id: r for r in clean_documents(docs).collect()}
    assert set(kept) == {4, 5, 9, 11}
    assert kept[5].text == GOOD and kept[5].n_chars == len(GOOD)
    assert clean_documents(docs.limit(0)).collect() == []
