"""The filtering and mixing stages of a corpus, with odd rows and clashing columns; and mixes with capped sources."""
# All documents, items and labels here are made up for the tests.

import random
from fractions import Fraction

import pytest

from paceboard.llm import decontamination, mixing, near_duplicates, toxicity

R = random.Random(8)
WORDS = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ["ale", "ore", "int", "usk", "eam", "old"]]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mixed_copy int, component_id string"


def prose(n):
    return " ".join(R.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    item, twin = prose(30), prose(200)
    texts = [prose(150), twin, twin, prose(90) + " " + item + " " + prose(40), None, "", "two words", prose(9000), *[prose(120) for _ in range(12)]]
    rows = [(i, text, None, None if i % 3 else "a", None, 7, "own") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(1, item), (None, None)], "item_id long, text string")


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_filters_keep_all_columns_and_clean_documents(spark, docs):
    corpus, items = docs
    everything = list(range(20))
    unique = near_duplicates.without_near_duplicates(corpus)
    clean = decontamination.without_leaks(corpus, items)
    harmless = toxicity.without_toxic(corpus, spark.createDataFrame([], "doc_id long, toxic int"))
    assert unique.columns == clean.columns == harmless.columns == corpus.columns
    assert ids(unique) == [i for i in everything if i != 2]
    assert ids(clean) == [i for i in everything if i != 3]
    assert ids(harmless) == everything


def test_mixed_documents_keep_a_column_named_like_the_stage_s_own(docs):
    mixed = mixing.mixed_documents(docs[0])
    rows = mixed.collect()
    assert mixed.columns == docs[0].columns and {(r.mixed_copy, r.component_id) for r in rows} == {(7, "own")}
    assert {4, 5}.isdisjoint(r.doc_id for r in rows)


def test_empty_tables_pass_every_stage(spark, docs):
    none, items = docs[0].where("doc_id < 0"), docs[1]
    for result in (near_duplicates.without_near_duplicates(none), decontamination.without_leaks(none, items), mixing.mixed_documents(none),
                   toxicity.without_toxic(none, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))):
        assert result.columns == none.columns and result.count() == 0


def plain_targets(sizes):
    """Shares by weight 1, 2, 3, capped at three times a source's size, the rest shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, left, found = {s: i % 3 + 1 for i, s in enumerate(order)}, Fraction(sum(sizes.values())), {}
    while True:
        free = [s for s in order if s not in found]
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        capped = [s for s in free if shares[s] > 3 * sizes[s]]
        if not capped:
            return {s: float(v) for s, v in (found | shares).items()}
        for s in capped:
            found[s] = Fraction(3 * sizes[s])
            left -= found[s]


def test_targets_with_capped_sources_match_a_plain_version(spark):
    sizes = {"a": 4000, "b": 10, "c": 300, "d": 900, "é": 5, None: 40}
    rows = [(i, " ".join(["w"] * (n // 5)), source) for i, (source, n) in enumerate((s, n) for s, n in sizes.items() for _ in range(5))]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    wanted = plain_targets(sizes)
    for source, n in sizes.items():
        own = [r for r in found if rows[r.doc_id][2] == source]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(n, round(wanted[source], 6))}
        assert abs(sum(r.taken for r in own) - wanted[source]) <= 1 and all(r.taken <= 3 * r.size for r in own)
