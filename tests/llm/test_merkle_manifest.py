"""The manifest against a tree built in one process, and documents against it."""

import hashlib

import pytest
from pyspark.sql import functions as F

from salesmart.llm import merkle_manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest int, place long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grown(nodes):
    """The root over ``(digest, leaves)`` and the siblings of every leaf, as lists."""
    witnesses = {name: [] for _, names in nodes for name in names}
    while len(nodes) > 1:
        runs, nodes = [nodes[i:i + 3] for i in range(0, len(nodes), 3)], []
        for run in runs:
            for i, (_, names) in enumerate(run):
                for name in names:
                    witnesses[name].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
            nodes.append((digest(*(d for d, _ in run)), [name for _, names in run for name in names]))
    return nodes[0][0], witnesses


def expected(rows):
    """``(doc_id, leaf, subroot, root, witness)`` for every row."""
    first = lambda value: (value is not None, value if isinstance(value, int) else (value or "").encode())
    order = sorted(range(len(rows)), key=lambda i: (first(rows[i][1]), first(rows[i][0]), leaf(rows[i])))
    sources = {}
    for i in order:
        sources.setdefault(rows[i][1], []).append(i)
    trees = {s: grown([(leaf(rows[i]), [i]) for i in held]) for s, held in sources.items()}
    root, above = grown([(trees[s][0], [s]) for s in sources])
    return sorted((str(rows[i][0]), leaf(rows[i]), trees[s][0], root, str(trees[s][1][i] + above[s]))
                  for s, held in sources.items() for i in held)


def found(df):
    return sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], str([tuple(x) for x in r["witness"]])) for r in df.collect())


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], DOCS)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_a_tree_built_at_once(spark, levels):
    sizes = {"a": 1, "b": 3, "é": 10, "Z": 28, None: 4, "": 2, "hot": 91}
    rows = [(7 * i % 101, source, "en", i, f"text\n{i}") for source, n in sizes.items() for i in range(n)]
    rows += [(5, "a", None, None, None), (5, "a", "en", 0, ""), (None, "a", "en", 1, "x"), (5, "b", "en", 1, "É" * 50_000)]
    rows += [(5, "b", "en", 1, "twice")] * 2
    assert found(merkle_manifest.build_manifest(frame(spark, rows).repartition(5), levels=levels)) == expected(rows)


def test_one_and_no_document(spark):
    one = [(1, "a", "en", 1, "x")]
    (row,) = merkle_manifest.build_manifest(frame(spark, one)).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf(one[0])
    assert row["witness"] == []
    assert merkle_manifest.build_manifest(frame(spark, one).limit(0)).collect() == []


def test_a_changed_document_does_not_lead_to_the_root(spark):
    rows = [(i, f"s{i % 3}", "en", 4, "text") for i in range(40)]
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("tex")).otherwise(F.col("text"))
    docs = frame(spark, rows).withColumn("witness", merkle_manifest.leaf_digest([*merkle_manifest.COVERED[:-1], changed]))
    manifest = merkle_manifest.build_manifest(docs.withColumnRenamed("witness", "now"), keep=["now", "digest"])
    held = manifest.select("doc_id", "digest", (merkle_manifest.folded_root("now", "witness") == F.col("root")).alias("same")).collect()
    assert {(r["doc_id"], r["digest"]) for r in held if not r["same"]} == {(i, 1) for i in range(0, 40, 5)}
