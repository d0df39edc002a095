"""The Merkle manifest against a plain version that holds everything in memory."""
# All documents here are made up for the tests.

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceboard.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, index int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes):
    """The root, and each node's siblings from the bottom up."""
    siblings, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(below):
            run = i - i % 8
            for m in members:
                siblings[m] += "".join(nodes[run:i] + nodes[i + 1:run + 8])
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        below = [sum(below[i:i + 8], []) for i in range(0, len(below), 8)]
    return (nodes or [None])[0], siblings


def plain_manifest(rows):
    languages = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for language in languages:
        own = sorted((r for r in rows if r[2] == language), key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(plain_leaf(r))))
        trees[language] = own, *plain_tree([plain_leaf(r) for r in own])
    root, upper = plain_tree([trees[language][1] for language in languages])
    return sorted((r[0] or -1, plain_leaf(r), trees[language][1], root, low + high) for language, high in zip(languages, upper) for r, low in zip(trees[language][0], trees[language][2]))


def rows(counts):
    made = [(i * 7 % 100_003, None if i % 5 == 0 else f"s{i % 3}", language, i, None if i % 11 == 0 else "Ünï " * (i % 4), "clash", 3)
            for i, language in enumerate(language for language, n in counts.items() for _ in range(n))]
    return made + made[:2] + [(None, None, None, None, None, None, None)]


def proofs(df):
    return sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof.replace("/", "").replace(".", "")) for r in df.collect())


def test_manifest_matches_a_plain_one(spark):
    made = rows({"en": 1300, "de": 64, "": 9, "fr": 1, "é": 8})
    found = merkle.prove_documents(spark.createDataFrame(made, SCHEMA).repartition(3))
    assert proofs(found) == plain_manifest(made)
    assert found.where("not verified").count() == 0


@pytest.mark.parametrize("n", [1, 8, 65, 700])
def test_trees_of_several_tiers_match_a_plain_one(spark, n):
    made = rows({"en": n, "de": 10})
    assert proofs(merkle.prove_documents(spark.createDataFrame(made, SCHEMA), levels=1)) == plain_manifest(made)


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 513, 600])
def test_places_number_all_nodes_in_completion_order(leaves):
    wanted = []

    def visit(level, index):
        if level:
            for child in range(index * 8, min(index * 8 + 8, merkle.width(level - 1, leaves))):
                visit(level - 1, child)
        wanted.append((level, index))

    top = next(level for level in range(9) if merkle.width(level, leaves) == 1)
    visit(top, 0)
    assert [int(merkle.place_in_log(level, np.int64(index), leaves)) for level, index in wanted] == list(range(len(wanted)))


def test_changed_documents_fail_and_an_empty_table_gives_nothing(spark):
    docs = spark.createDataFrame(rows({"en": 20, "de": 3}), SCHEMA)
    changed = F.when(F.col("doc_id") == 28, "other").otherwise(F.col("text"))
    found = merkle.prove_documents(docs, changed)
    assert {r.doc_id for r in found.where("not verified").collect()} == {28}
    row = found.where("doc_id = 35").first()
    assert merkle.fold(row.leaf, row.proof) == row.root == row.folded_root
    assert merkle.prove_documents(docs.where("doc_id < 0")).count() == 0
