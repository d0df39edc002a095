"""Secret scans against plain patterns, and the randomness battery against made-up strings."""
# All passwords, keys and random strings here are made up for the tests.

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from paceboard.llm import secret_scan

R = random.Random(3)
ORDINARY = ["internationalization", "keitlichschenverpfung", "Donaudampfschifffahrtsgesellschaft", "src/main/java/com/example/Application", "getUserNameFromSessionContext",
            "aaaaaaaaaaaaaaaaaaaaaaaa", "abcdefghijklmnopqrstuvwxyz0123456789", "20240131235959000001", "state-of-the-art-technology", "================", "_____________________",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "THIS_IS_A_LONG_CONSTANT_NAME_2", "0000000000000000abcdef"]


def made_up_key(letters, n):
    return "".join(R.choice(letters) for _ in range(n))


def levels(strings):
    data = np.frombuffer("".join(strings).encode(), dtype=np.uint8)
    lengths = np.array([len(s) for s in strings])
    return secret_scan.randomness(data, np.cumsum(lengths) - lengths, lengths)


def test_random_strings_stand_out_from_ordinary_ones():
    assert levels(ORDINARY).max() < 3
    for letters, n in [(string.ascii_letters + string.digits, 32), (string.ascii_letters + string.digits + "+/", 40), ("0123456789ABCDEF", 64), (string.ascii_lowercase + string.digits, 40)]:
        assert (np.quantile(levels([made_up_key(letters, n) for _ in range(300)]), [0.1, 0.5]) > [2, 4]).all()


def plain_spans(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate([
            ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(start, kind, end) for start, _, end, kind in sorted(found)]


TEXTS = [None, "", "é password = 'hunter22' and token:abc", "API_KEY=\"abc.def-1\" apikey : x", "ſecret=abcdefgh toKen=abcdefgh", "AKIA" + "B2" * 8 + " AKIA" + "B2" * 7, "Ünï " + "0a" * 12 + "x" + "0a" * 11,
         "secret=" + "0f" * 16, "passwordpassword==abcdef1", "token=" + "AKIA" + "C3" * 9]


@pytest.mark.parametrize("seed", range(3))
def test_known_forms_match_plain_patterns(seed):
    r = random.Random(seed)
    parts = ["password", "Token", "api_key", "api", "'", '"', " ", "  ", ":", "=", "abc123", "é", "AKIA", "Z9" * 8, "0a1b" * 5, "ff", "\n"]
    texts = TEXTS + ["".join(r.choice(parts) for _ in range(40)) for _ in range(300)]
    known, _ = secret_scan.scan(pa.array(texts, pa.string()))
    order = list(secret_scan.FORMS)
    assert [sorted(((s["start"], s["kind"], s["end"]) for s in spans), key=lambda s: (s[0], order.index(s[1]))) for spans in known] == [plain_spans(t) for t in texts]


def test_random_strings_are_added_and_ordinary_ones_are_not(spark):
    key = made_up_key(string.ascii_letters + string.digits, 44)
    words = [word for word in ORDINARY if not plain_spans(word)] * 30
    rows = [(i, f"wörd {word} end", 0) for i, word in enumerate(words)] + [(1000, f"é {key}, then secret={key}", 1), (None, None, None), (1001, "x" * 200_000, 1)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int"))
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found.where("size(spans) > 0").collect()}
    assert spans == {1000: [(2, "random", 46), (53, "assign", 104)]}
    assert found.count() == len(rows)
    assert secret_scan.find_secrets(found.selectExpr("doc_id", "'a' AS text", "spans AS tested")).where("size(spans) > 0").count() == 0
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
