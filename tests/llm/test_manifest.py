"""The Merkle manifest against a plain Python tree, on rows made up for the test."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from shoplens.llm import manifest as m

SCHEMA = "doc_id long, lang string, text string"


def hashed(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(digests):
    """The last digest and, per leaf, the siblings on its way up."""
    nodes, paths = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        raised = []
        for run in itertools.batched(nodes, 2):
            for node, beside in zip(run, reversed(run)):
                for leaf in node[1] if len(run) == 2 else []:
                    paths[leaf].append(beside[0])
            raised.append((hashed(*(n[0] for n in run)), [leaf for n in run for leaf in n[1]]))
        nodes = raised
    return nodes[0][0], paths


def plain_manifest(rows):
    first = lambda v: (v is not None, v if v is not None else 0)
    trees = []
    for lang in sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        members = sorted((first(r[0]), plain_leaf(r)) for r in rows if r[1] == lang)
        trees.append(([leaf for _, leaf in members], *plain_tree([leaf for _, leaf in members])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return root, sorted((leaf, hashed(*path, *up)) for (leaves, _, paths), up in zip(trees, above)
                        for leaf, path in zip(leaves, paths))


def climbed(spark, rows, changed="false"):
    leaf = m.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", leaf)
    built = m.build_manifest(table, "lang", "doc_id")
    shown = F.when(F.expr(changed), F.sha2(F.lit("another row"), 256)).otherwise(F.col("digest"))
    return built, m.climb(built, built.leaves.withColumn("digest", shown)).collect()


@pytest.mark.parametrize("rows", [
    [(1, "en", "a")],
    [(i, "en", str(i)) for i in range(5)],
    [(i, "de" if i % 3 else None, "é" * i) for i in range(40)] + [(7, "Z", "x"), (None, "de", None), (None, "de", "")],
    [(5, "en", "same")] * 7 + [(5, "en", "other"), (1, "", None)],
    [(i, "en", "t") for i in range(2 ** m.LINK_LEVELS + 1)] + [(i, "fr", "t") for i in range(3)],
], ids=["one row", "one tree", "nulls and accents", "repeated rows", "two links high"])
def test_roots_and_proofs_equal_a_plain_tree(spark, rows):
    root, proofs = plain_manifest(rows)
    built, got = climbed(spark, rows)
    assert built.root == root
    assert {r.folded for r in got} == {root}
    assert sorted((r.row.leaf, hashed(r.proof.hex())) for r in got) == proofs


def test_every_level_of_a_high_tree_has_its_own_nodes(spark, monkeypatch):
    monkeypatch.setattr(m, "LINK_LEVELS", 2)
    rows = [(i, "en", "t") for i in range(70)] + [(i, "fr", "t") for i in range(3)]
    root, proofs = plain_manifest(rows)
    built, got = climbed(spark, rows)
    assert built.nodes.count() == built.nodes.select("node").distinct().count()
    assert {r.folded for r in got} == {root}
    assert sorted((r.row.leaf, hashed(r.proof.hex())) for r in got) == proofs


def test_only_changed_rows_miss_the_root(spark):
    built, got = climbed(spark, [(i, "en" if i % 2 else "fr", "t") for i in range(30)], "row.doc_id % 7 = 0")
    assert {r.row.doc_id for r in got if r.folded != built.root} == {0, 7, 14, 21, 28}
    assert len(got) == 30


def test_an_empty_table_has_no_root(spark):
    built, got = climbed(spark, [])
    assert (built.root, got) == (None, [])


def test_leaves_share_the_path_of_their_node(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
                                    m.row_digest(F.col("id")).alias("leaf"))
    built = m.build_manifest(rows, "lang", "doc_id")
    assert m._paths(built).count() == built.nodes.count() < 20
