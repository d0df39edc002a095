"""Groups of near-duplicates against a comparison of all pairs."""
# All texts here are made up for the tests.

import random

import numpy as np

from paceboard.llm import near_duplicates


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_components(texts):
    """The smallest id reachable by links, from all pairs."""
    sets, parent = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(texts)
    for at, a in enumerate(ids):
        for b in ids[at + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def family(seed, pairs, words=150):
    """Pairs of copies of one text, without the text itself: three words of each are replaced, one of them alike in a pair."""
    r = random.Random(seed)
    text = [f"w{r.randrange(5000)}" for _ in range(words)]
    places, copies = list(range(5, words - 8, 7)), []
    for pair in range(pairs):
        common, *rest = r.sample(places, 5)
        for own in (rest[:2], rest[2:]):
            copy = list(text)
            copy[common] = f"pair{pair}"
            for place in own:
                copy[place] = f"own{r.randrange(10 ** 9)}"
            copies.append(" ".join(copy))
    return copies


def found_components(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    return {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}


def test_no_link_is_missed_in_a_family_of_edited_copies(spark):
    texts = dict(enumerate(family(1, 300)))
    assert found_components(spark, texts) == plain_components(texts)


def test_families_of_all_sizes(spark):
    copies = [copy for seed, pairs in enumerate([1, 2, 3, 5, 8, 13, 21, 34]) for copy in family(seed, pairs, words=random.Random(seed).choice([60, 90, 200]))]
    random.Random(4).shuffle(copies)
    texts = dict(enumerate(copies))
    assert found_components(spark, texts) == plain_components(texts)


def test_merged_components_match_all_pairs(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", 64)
    r = np.random.default_rng(2)
    for _ in range(30):
        base = r.choice(10_000, 60, replace=False)
        sets = [np.unique(np.concatenate([r.permutation(base)[:r.integers(40, 60)], r.choice(10_000, r.integers(0, 12))])).astype(np.uint64) for _ in range(25)]
        components = r.integers(0, 12, 25)
        wanted, before = components.copy(), None
        while before is None or (wanted != before).any():
            before = wanted.copy()
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    common = len(np.intersect1d(a, b))
                    if components[i] == components[j] or 100 * common >= 75 * (len(a) + len(b) - common):
                        wanted[i] = wanted[j] = min(wanted[i], wanted[j])
        assert near_duplicates.merged_components(sets, components).tolist() == wanted.tolist()
