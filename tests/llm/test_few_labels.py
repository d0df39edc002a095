"""Toxicity scores with hardly any labels, and with odd tables."""
# All texts and labels here are made up for the tests.

import pytest

from paceboard.llm import toxicity

DOCS = [(i, text, 1.0, "x") for i, text in enumerate(["you are awful", "a fine day", None, "", "fine " * 30_000, *["so it goes"] * 75])]

# Both of these documents fall into the part of the labels that calibrates the scores.
TUNING = (25, 38)


def scores(spark, labels, docs=DOCS):
    frame = spark.createDataFrame(docs, "doc_id long, text string, score double, fold string")
    rows = toxicity.score_toxicity(frame, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    return sorted(r.doc_id for r in rows)


@pytest.mark.parametrize("pair", [(0, 1), (2, 3), TUNING])
def test_two_labels_are_enough_to_run(spark, pair):
    assert scores(spark, [(pair[0], 1), (pair[1], 0), (None, 1), (7, None), (999, 1)]) == list(range(len(DOCS)))


def test_without_labels_or_documents(spark):
    assert scores(spark, []) == list(range(len(DOCS)))
    assert scores(spark, [(1, 1)], []) == []
