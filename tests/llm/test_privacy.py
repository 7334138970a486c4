"""Personal data against Python's patterns; all addresses and numbers are made up."""

import hashlib
import re

from salesmart.llm.privacy import find_personal_data, remove_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "a@b.c_d@e.f x", "1.2.3.4.5.6.7.8 0001.2.3.255 1.2.3.256", "4539 1488 0343 6467 12 1 2 3",
    "4539148803436467", "+1 (234) 555-1234 +12 é😀 x.y@z.com +1234567890123456", "..@a.b @a.b a@b a@b..c a@b.c.",
    "12-34 5 4539148803436467-1", "+1 ((((1 +5 5 5 5 5 5 5 5.", "@" * 5 + "a@b.co@d.e", "7" * 3000, "a@b.c " * 300,
]


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    spans = [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
             for m in re.finditer(pattern, text or "") if is_valid(kind, m[0])]
    named = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    return *(sum(s[0] == kind for s in spans) for kind in PATTERNS), hashlib.sha256(named.encode()).hexdigest(), named


def test_entities_equal_those_of_the_patterns(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, entities string")
    found = find_personal_data(docs.drop("entities")).collect()
    assert len(found) == len(rows) + 3
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: expected(t) for i, t, _ in rows}


def test_a_term_that_only_stands_by_a_number_is_found_and_removed(spark):
    texts = [f"w{i} v{i} call zorbex today at +1 (234) 555-0100 or later u{i}" for i in range(4)]
    texts += ["today we call at noon or later"] * 9
    docs = spark.createDataFrame(
        [(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert spans[0] == "phone:27:44,term:11:17"
    assert spans[9] == ""
    cleaned = {r.doc_id: r for r in remove_personal_data(docs).collect()}
    assert cleaned[0].text == "w0 v0 call [term] today at [phone] or later u0"
    assert cleaned[0].n_chars == len(cleaned[0].text)
    assert cleaned[9].text == texts[9]


def test_a_revealing_term_is_removed_wherever_it_stands(spark):
    # The nickname and the address are made up.
    texts = [f"w{i} v{i} ask zorbex today at a.b@c.de or later u{i}" for i in range(3)]
    texts[0] += " or" * 40 + " Zorbex again"
    texts += ["Zorbex\twas é here"] + ["today we ask at noon or later"] * 9
    docs = spark.createDataFrame(
        [(i if i < 3 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    cleaned = {r.text for r in remove_personal_data(docs).collect()}
    assert cleaned == {t.replace("zorbex", "[term]").replace("Zorbex", "[term]").replace("a.b@c.de", "[email]") for t in texts}
    assert "term:0:6" in {r.spans for r in find_personal_data(docs).collect()}


def test_neighbours_at_the_ends_of_a_text_and_in_a_fixed_signature_count(spark):
    # Names and addresses are made up.
    signature = "with kind regards from quilp at the old harbour office, second floor, d.e@f.gh"
    texts = [f"zorbex a.b@c.de u{i} v{i} 10.0.0.1 mirval" for i in range(3)] + [f"w{i} {signature}" for i in range(3)]
    texts += ["with kind regards from at the old harbour office, second floor,"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in remove_personal_data(docs).collect()}
    assert cleaned[0] == "[term] [email] u0 v0 [ip] [term]"
    assert cleaned[3] == "w0 " + signature.replace("quilp", "[term]").replace("d.e@f.gh", "[email]")


def test_copies_of_one_text_disclose_nothing(spark):
    docs = spark.createDataFrame([(i, "first zorbex is at a.b@c.de now then") for i in range(9)], "doc_id long, text string")
    assert {r.spans for r in find_personal_data(docs).collect()} == {"email:19:27"}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).collect() == [] and remove_personal_data(docs).collect() == []


def test_a_text_with_very_many_addresses(spark):
    # 2,000 made-up addresses; the name beside each one stands nowhere else.
    text = " ".join(f"n{i} a{i}@b.co é" for i in range(2_000))
    docs = spark.createDataFrame([(1, text), (2, "n5 é")], "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert tuple(found[1])[1:] == expected(text)
    assert {r.text for r in remove_personal_data(docs).collect()} == {re.sub(r"a\d+@b.co", "[email]", text), "n5 é"}


def test_columns_named_like_those_of_the_search(spark):
    names = ["entities", "terms", "spans", "masked", "held_terms", "document", "found_in"]
    docs = spark.createDataFrame([(1, "a@b.co x", *range(7))], f"doc_id long, text string, {', '.join(f'{n} int' for n in names)}")
    assert [tuple(r) for r in remove_personal_data(docs).collect()] == [(1, "[email] x", *range(7))]
