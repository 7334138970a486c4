"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checked (address parts, check digits, number of digits). They are the
protected entities.

Other words can reveal them: a nickname or a customer code that stands next to one
address wherever it occurs says as much as the address itself. How strongly a term
``t`` reveals an entity ``e`` follows from their co-occurrence in the corpus. The
information that ``t`` gives about ``e`` falls short of all there is to know about
``e`` by ``-log2 P(e | t)`` bits. A term that falls short by at most ``MISSING_BITS``
and was seen next to ``e`` in ``LEAST_CONTEXTS`` different texts exceeds the
disclosure threshold, and all its occurrences in all texts count as personal data,
also those far from any entity. Copies of a text count as one, so repetition alone
discloses nothing.

Everything runs as DataFrame expressions; positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import ensure_checkpoint_dir, scratch_path

#: Characters before and after an entity that count as next to it.
CONTEXT_CHARS = 60
#: Different texts in which a term stands next to an entity, at least.
LEAST_CONTEXTS = 3
MISSING_BITS = 1.0

#: Kinds of protected entities in the order of their spans, with the patterns
#: that find candidates. A candidate begins where a run of its characters begins
#: or where the last one ended (\\G), which is where the leftmost match would.
#: Repeated groups are possessive: Java matches those in a loop, others by
#: recursion, which a long row of digits would exhaust.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which no candidate of the kind can be there.
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}

TERM = "term"
#: Stands for each character of an entity where words beside it are looked for.
_MASK = "\uFFFF"
#: Items that a list is extended by at once.
_BLOCK = 256
_SPACE = r"[\x20\x09-\x0D]"
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check of card numbers."""
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.transform(places, worth), F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Compared as text of one length, as a part may have any number of digits.
        part = lambda x: F.ltrim(x, F.lit("0"))
        return F.forall(F.split(value, r"\."), lambda x: (F.length(part(x)) <= 3) & (F.lpad(part(x), 3, "0") <= "255"))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _spans(kind: str, found: Column) -> Column:
    """Valid candidates of a kind with their places: each starts after the text
    between the candidates and the candidates before it."""
    gaps = F.slice(F.split("text", KINDS[kind]), F.lit(1), F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(at: Column, step: Column) -> tuple[Column, Column, Column]:
        start = at + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return end, F.array(span), F.lit(True)

    none = F.array().cast(_SPANS)
    return F.when(F.size(found) > 0, F.filter(_gathered(steps, add, _SPANS), lambda s: _valid(kind, s["value"]))).otherwise(none)


def _gathered(steps: Column, add, kind: str) -> Column:
    """The items that ``add(at, step)`` yields for each step, in one list; it returns the
    next ``at``, which begins at 0, the items, and whether they count.

    A list that grows one by one would be copied each time, so items are first held in
    a short one, and the full ones are joined at the end.
    """
    def step_on(done: Column, step: Column) -> Column:
        at, items, counts = add(done["at"], step)
        full = F.size(done["held"]) >= _BLOCK
        return F.struct(
            at.alias("at"), F.when(full & counts, F.concat(done["lists"], F.array(done["held"]))).otherwise(done["lists"]).alias("lists"),
            F.when(~counts, done["held"]).when(full, items).otherwise(F.concat(done["held"], items)).alias("held"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("lists"), F.array().cast(kind).alias("held"))
    return F.aggregate(steps, start, step_on, lambda done: F.flatten(F.concat(done["lists"], F.array(done["held"]))))


def _replaced(spans: Column, replacement) -> Column:
    """The text with each span replaced; of spans that overlap only the first is."""
    ordered = F.array_sort(F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(at: Column, s: Column) -> tuple[Column, Column, Column]:
        pieces = F.array(F.substring("text", at + 1, s["start"] - at), replacement(s))
        # A span inside or across the last one adds nothing but its end.
        return F.greatest(at, s["end"]), pieces, s["start"] >= at

    last = F.greatest(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
    return F.concat(F.array_join(_gathered(ordered, add, "array<string>"), ""), F.substring("text", last + 1, F.length("text")))


def with_entities(docs: DataFrame) -> DataFrame:
    """The documents with a column ``entities``: the protected entities in their
    text as ``(kind, start, end, value)``, by kind, then by place."""
    text = F.col("text")
    found = {kind: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in KINDS.items()}
    for kind, char in _NEEDED.items():
        found[kind] = F.when(F.contains(text, F.lit(char)), found[kind]).otherwise(F.array().cast("array<string>"))
    candidates = docs.withColumns({f"candidate_{kind}": F.coalesce(x, F.array().cast("array<string>")) for kind, x in found.items()})
    return _once(candidates, "entities", F.concat(*(_spans(kind, F.col(f"candidate_{kind}")) for kind in KINDS))).drop(
        *(f"candidate_{kind}" for kind in KINDS))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once per row. The planner would copy a plain one
    into every expression that uses it, even into those that run for each entity."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_masked(found: DataFrame) -> DataFrame:
    """The documents with a column ``masked``: their text with every character that is
    part of an entity replaced, so that words keep their places."""
    covered = F.array_sort(F.transform("entities", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def add(at: Column, s: Column) -> tuple[Column, Column, Column]:
        gap = F.substring("text", at + 1, F.greatest(s["start"] - at, F.lit(0)))
        hidden = F.repeat(F.lit(_MASK), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0)))
        return F.greatest(at, s["end"]), F.array(gap, hidden), F.lit(True)

    last = F.array_max(F.transform("entities", lambda s: s["end"]))
    masked = F.concat(F.array_join(_gathered(covered, add, "array<string>"), ""), F.substring("text", last + 1, F.length("text")))
    masked = F.when(F.size("entities") > 0, masked).otherwise(F.col("text"))
    return _once(found, "masked", masked)


def _neighbours(found: DataFrame) -> DataFrame:
    """``row, context, entity, term, start``: each whole word near an entity that
    is no part of one. ``row`` numbers the documents, ``context`` their texts."""
    def surroundings(e: Column) -> Column:
        # One more character on each side tells whether the outer word is whole.
        at = F.greatest(e["start"] - CONTEXT_CHARS - 1, F.lit(0))
        return F.struct(
            F.concat_ws(":", e["kind"], F.lower(e["value"])).alias("entity"), e["start"].alias("start"), e["end"].alias("end"),
            at.alias("at"), F.substring("masked", at + 1, e["end"] + CONTEXT_CHARS + 1 - at).alias("window"))

    # Rows leave the text behind before there is one for each entity.
    near = found.select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("context"), F.transform("entities", surroundings).alias("all")
    ).select("row", "context", F.explode("all").alias("e")).select("row", "context", "e.*")
    first = F.greatest(F.col("start") - CONTEXT_CHARS, F.lit(0))
    begin, end = first - F.col("at"), F.col("end") - F.col("at")
    whole = lambda beyond: beyond.rlike(rf"^{_SPACE}?\z")
    before = F.when(begin > 0, F.substring("window", begin, F.lit(1))).otherwise("")
    after = F.substring("window", end + CONTEXT_CHARS + 1, F.lit(1))
    sides = F.array(
        F.struct(first.alias("side_at"), F.substring("window", begin + 1, F.col("start") - first).alias("side"),
                 whole(before).alias("first_whole"), F.lit(False).alias("last_whole")),
        F.struct(F.col("end").alias("side_at"), F.substring("window", end + 1, F.lit(CONTEXT_CHARS)).alias("side"),
                 F.lit(False).alias("first_whole"), whole(after).alias("last_whole")),
    )
    words = near.select("row", "context", "entity", F.explode(sides).alias("s")).select(
        "row", "context", "entity", "s.side_at", "s.first_whole", "s.last_whole", F.split("s.side", _SPACE).alias("words"))
    # The word at the inner end touches the entity.
    inner = words.select("*", F.posexplode("words").alias("i", "word")).filter(
        (F.expr("(i > 0 OR first_whole) AND (i < size(words) - 1 OR last_whole) AND word <> ''")) & ~F.contains("word", F.lit(_MASK)))
    before_word = F.when(F.col("i") > 0, F.length(F.array_join(F.slice("words", F.lit(1), F.col("i")), " ")) + 1).otherwise(0)
    return inner.select("row", "context", "entity", F.lower("word").alias("term"), (F.col("side_at") + before_word).alias("start"))


def revealing_terms(found: DataFrame) -> DataFrame:
    """``term``: the words that give away an entity near them, in lower case.

    ``found`` holds the documents with their entities and masked texts. Counts cover all texts.
    """
    near = _neighbours(found.filter(F.size("entities") > 0)).distinct().checkpoint()
    spark = found.sparkSession
    together = near.groupBy("entity", "term").agg(
        F.countDistinct("context").alias("contexts"), F.countDistinct("row", "start").alias("together")
    ).filter(F.col("contexts") >= LEAST_CONTEXTS)
    path = scratch_path(spark, "revealing-terms")
    together.write.parquet(path)
    together = spark.read.parquet(path)
    alone = (
        found.select(F.explode_outer(F.split(F.lower("text"), f"{_SPACE}+")).alias("term"))
        .join(together.select("term").distinct(), "term").groupBy("term").agg(F.count("term").alias("alone"))
    )
    return together.join(alone, "term").filter(
        -F.log2(F.col("together") / F.col("alone")) <= MISSING_BITS).select("term").distinct()


def with_terms(found: DataFrame) -> DataFrame:
    """The documents with a column ``terms``: every place of a revealing term in
    their text that is no part of an entity, near one or not."""
    spark, found = found.sparkSession, with_masked(found)
    path = scratch_path(spark, "revealing-terms")
    revealing_terms(found).write.parquet(path)
    # Repeated ids may have different texts, and some documents have no id.
    key = F.xxhash64("text")
    holders = (
        found.select("doc_id", key.alias("text_key"), F.explode(F.array_distinct(F.split(F.lower("text"), f"{_SPACE}+"))).alias("term"))
        .join(spark.read.parquet(path), "term")
        .groupBy(F.col("doc_id").alias("found_in"), F.col("text_key").alias("found_text"))
        .agg(F.collect_set("term").alias("held_terms"))
    )
    path = scratch_path(spark, "revealing-places")
    holders.write.parquet(path)
    held = found.join(spark.read.parquet(path), F.col("doc_id").eqNullSafe(F.col("found_in")) & (key == F.col("found_text")), "left")

    def add(at: Column, word: Column) -> tuple[Column, Column, Column]:
        end, term = at + F.length(word), F.lower(word)
        span = F.struct(F.lit(TERM).alias("kind"), at.alias("start"), end.alias("end"), term.alias("value"))
        return end + 1, F.array(span), F.array_contains("held_terms", term)

    places = _gathered(F.split("masked", _SPACE), add, _SPANS)
    return held.withColumn("terms", F.when(F.col("held_terms").isNotNull(), places).otherwise(F.array().cast(_SPANS))).drop(
        "found_in", "found_text", "held_terms", "masked")


def _named(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of entities of each kind (``n_email, n_ip, n_card,
    n_phone``), ``base_sha256`` over their places and ``spans``, all places.

    A place reads ``kind:start:end``; revealing terms follow the entities. A
    NULL or empty text has none. Repeated rows get a row each, and columns
    besides ``doc_id`` and ``text`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = with_terms(with_entities(docs.select("doc_id", "text")))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_named(F.col("entities")), 256).alias("base_sha256"),
        _named(F.concat("entities", "terms")).alias("spans"))


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every entity and revealing term replaced by its kind
    in brackets. Columns stay as they are; ``n_chars`` follows the text."""
    ensure_checkpoint_dir(docs.sparkSession)
    # Packed, so that no column of the documents is taken for one of the search.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("document")
    found = with_terms(with_entities(docs.select("doc_id", "text", others)))
    spans = F.concat("entities", "terms")
    named = _replaced(F.col("spans"), lambda s: F.concat(F.lit("["), s["kind"], F.lit("]")))
    clean = found.select("document", "text", spans.alias("spans")).select(
        "document", F.when(F.size("spans") > 0, named).otherwise(F.col("text")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*(changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a data set."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
