"""License phrases and notices, against a scan of every block in Python."""

import re

from salesmart.llm.license_scan import PHRASES, TEMPLATES, find_notices, scan_licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None, "", " .,\n", "MIT License mit license, MIT\nlicense", "é mit license apache license general public license x",
    "Permission is hereby granted, free of\ncharge, to any person obtaining a copy of this software",
    "x " * 50 + "Permission is hereby granted, free of charge, to person obtaining a copy software " + "y " * 70,
    "hereby " * 40, "Licensed under the Apache License, Version 2.0.", "smit licenses mit  license", "a " * 20_000 + "mit license",
]


def expected(text):
    words = WORD.findall((text or "").lower())
    places, base = [], set()
    for phrase, label in PHRASES.items():
        phrase = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        places += found
        base |= {label} if found else set()
    labels, score = set(base), 0.0
    for label, template in TEMPLATES.items():
        wanted = set(template.split())
        best = max((len(wanted & set(words[i:i + 64])) / len(wanted) for i in range(0, len(words), 32)), default=0)
        if best >= 0.8:
            labels.add(label)
            score = max(score, best)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


def test_scan_equals_a_search_of_all_blocks(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[3:5], "doc_id long, text string, labels string")
    found = scan_licenses(docs).collect()
    assert len(found) == len(rows) + 2
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: expected(t) for i, t, _ in rows}


def test_a_whole_license_is_a_template(spark):
    words = [f"clause{i}" for i in range(600)]
    most = " ".join(w for i, w in enumerate(words) if i % 7)
    few = " ".join(w for i, w in enumerate(words) if i % 3)
    texts = ["x " * 500 + most + " y" * 500, "x " * 500 + few, " ".join(words[:470]) + " x" * 1300 + " ".join(words[470:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_notices(docs, {"long": " ".join(words)}).collect()
    assert [(r.doc_id, r.found, round(r.score, 3)) for r in found] == [(0, ["long"], round(514 / 600, 3))]


def test_labels_stay_with_their_text(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    docs = spark.createDataFrame([(None, notice), (None, "a"), (1, notice), (1, "b"), (1, notice)], "doc_id long, text string")
    found = sorted((str(r.doc_id), r.labels) for r in scan_licenses(docs).collect())
    assert found == [("1", ""), ("1", "apache,apache-notice"), ("1", "apache,apache-notice"), ("None", ""), ("None", "apache,apache-notice")]


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
