"""Periodic runs against a search that tries every start and period."""
# All texts here are made up for the tests.

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from paceboard.llm import periodic_runs


def plain_runs(words):
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def plain_result(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(seed, n=150):
    r, texts = random.Random(seed), []
    for _ in range(n):
        letters, words = r.choice(["ab", "abc", "abcdefghij"]), []
        while len(words) < r.choice([3, 20, 90, 300]):
            phrase = [r.choice(letters) * r.choice([1, 1, 2]) for _ in range(r.choice([1, 2, 3, 5, 8, 17, 40]))]
            words += (phrase * r.choice([1, 1, 3, 4, 5, 9]))[:r.randrange(1, 200)]
        texts.append(r.choice(["", " ", "\n"]) + r.choice([" ", "\t \x0b"]).join(words) + r.choice(["", "  "]))
    return texts


def results(texts):
    runs, collapsed = periodic_runs.runs_of_texts(pa.array(texts, pa.string()))
    return [([(r["start"], r["length"], r["period"]) for r in own], text) for own, text in zip(runs.to_pylist(), collapsed.to_pylist())]


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_a_plain_search(seed):
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "É É É É É É ", "x", "a A a A a A", *made_up_texts(seed), "", None]
    assert results(texts) == [plain_result(t) for t in texts]


def test_long_texts_with_long_periods():
    r = random.Random(9)
    phrase = [str(r.randrange(10 ** 6)) for _ in range(1500)]
    text = " ".join(["start", *phrase * 5, *["so"] * 20_000, *phrase[:600] * 6, "end"])
    assert results([text]) == [([(1, 7500, 1500), (7501, 20_000, 1), (27_501, 3600, 600)], " ".join(["start", *phrase, "so", *phrase[:600], "end"]))]


def test_periods_beyond_the_largest_block_are_found():
    for text in made_up_texts(7):
        words = (text or "").split()
        codes = np.array([hash(w) & 0xFFFFFFFF for w in words] + [1 << 40], dtype=np.uint64)
        found = periodic_runs.find_runs(codes, np.array([0]), np.array([len(codes)]), largest_block=4)
        assert [tuple(run) for run in found.tolist()] == plain_runs(words)


@pytest.mark.parametrize("size", [2, 64, 256, 1024])
def test_transform_gives_exact_correlations(size):
    a, b = np.random.default_rng(size).integers(-1000, 1000, (2, 3, size)).astype(float)
    product = periodic_runs.transform(a, size) * periodic_runs.transform(b, size)[:, -np.arange(size) % size]
    found = periodic_runs.transform(product % periodic_runs.PRIME - periodic_runs.PRIME // 2, size)
    shifted = periodic_runs.transform(np.full((1, size), float(periodic_runs.PRIME // 2)), size)
    wanted = np.array([[sum(x * np.roll(y, -d)) for d in range(size)] for x, y in zip(a, b)])
    assert ((found + shifted - size * wanted) % periodic_runs.PRIME == 0).all()


def test_tables_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, "go go go go go go on", 5), (1, "go go go go go go on", 6), (None, None, None), (2, "", 1)]
    found = periodic_runs.find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"))
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in found.collect()) == [(0, 0, ""), (1, 1, "go on"), (1, 1, "go on"), (2, 0, "")]
    assert periodic_runs.find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
