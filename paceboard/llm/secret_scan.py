"""Secrets in documents: known forms, and strings that look random.

Passwords and keys that follow their name, cloud access keys and long hex strings
are found by their form. Any other string of 16 characters or more is put to a
battery of tests in the encoding that its characters suggest:

* chi-squared: are its symbols spread more evenly than those of ordinary strings?
* runs: does it switch between lower case, upper case and digits more often?
* serial correlation: are neighbouring symbols unrelated, unlike in "abcdef..."?

Together they give the chance that an ordinary string looks so random. A corpus
holds millions of ordinary strings, so a fixed limit would let many pass. The
limit is set so that the expected share of false finds stays small (Benjamini and
Hochberg), for each class of lengths by itself: short strings give weaker
evidence and are far more frequent.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceboard.llm.batches import pieces, spread
from paceboard.llm.storage import Workspace
from paceboard.llm.text_hash import text_bytes

PIECE_BYTES = 4_000_000
# Kinds in the order in which spans with equal starts are listed: pattern, the group that must have a least length, that length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
RANDOM = "random"
# What a text must hold to have a span of a kind; a fast first look at each text.
HINTS = {"assign": r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}

LEAST_LENGTH = 16
LENGTH_CLASSES = [16, 20, 24, 32, 48, 64, 128]
# Encodings: number of symbols; then, for ordinary strings, the chance that two symbols are equal, and
# that a symbol and the next one differ in kind. Names in mixed case switch more often than other strings.
ENCODINGS = {"hex": (16, 0.11, 0.1), "letters": (26, 0.067, 0.1), "base32": (32, 0.065, 0.1), "base36": (36, 0.06, 0.1), "base64": (64, 0.055, 0.25)}
UNRELATED = 3.5  # standard errors of the serial correlation
LEVELS_PER_DIGIT = 10
TOP_LEVEL = 300
FALSE_FINDS = 0.01


def spans_by_form(text: str, kinds: list[str]) -> list[tuple[int, str, int]]:
    """Start, kind and end of all spans of these kinds, in characters."""
    found = []
    for kind in kinds:
        pattern, group, least = FORMS[kind]
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def _character_table(groups: list[str]) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    for number, letters in enumerate(groups, 1):
        table[np.frombuffer(letters.encode(), dtype=np.uint8)] = number
    return table


_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KIND = _character_table([_LOWER, _UPPER, "0123456789", "+/_-"])
_VALUE = _character_table([*"0123456789", *_LOWER, *_UPPER, *"+/_-"])
_OUTSIDE = {"hex": _character_table([_LOWER[6:] + _UPPER[6:]]) > 0, "base32": _character_table(["0189"]) > 0}


def randomness(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each string, -log10 of the chance that an ordinary one looks as random; 0 for numbers."""
    at, owner = spread(starts, lengths), np.repeat(np.arange(len(starts)), lengths)
    letters, n = data[at], lengths.astype(np.float64)
    kind, value = _KIND[letters], _VALUE[letters].astype(np.float64)
    some = lambda mask: np.bincount(owner[mask], minlength=len(starts)) > 0
    lower, upper, digit, sign = (some(kind == k) for k in (1, 2, 3, 4))
    one_case = ~(lower & upper) & ~sign
    encoding = np.select([one_case & digit & (lower | upper) & ~some(_OUTSIDE["hex"][letters]), one_case & ~digit, one_case & ~lower & ~some(_OUTSIDE["base32"][letters]), one_case],
                         ["hex", "letters", "base32", "base36"], "base64")
    symbols, equal, usual = np.array([ENCODINGS[e] for e in encoding], dtype=np.float64).reshape(-1, 3).T

    # Chi-squared grows with the number of equal pairs, whose mean and variance are known for given symbol rates.
    counts = np.unique(owner * 256 + letters, return_counts=True)
    squares = np.bincount(counts[0] // 256, weights=counts[1].astype(np.float64) ** 2, minlength=len(starts))
    chi = symbols * squares / n - n
    pairs = n * (n - 1)
    ordinary = symbols * (n + pairs * equal) / n - n
    spread_of_chi = symbols / n * np.sqrt(2 * pairs * (equal - equal ** 2 + 0.5 * (n - 2) * equal ** 2))
    even = np.minimum((chi - ordinary) / spread_of_chi, 0) ** 2 / 2

    within = owner[1:] == owner[:-1]
    switches = np.bincount(owner[1:][within & (kind[1:] != kind[:-1])], minlength=len(starts)) / (n - 1)
    share = np.clip(switches, usual, 1 - 1e-9)
    often = (n - 1) * (share * np.log(share / usual) + (1 - share) * np.log((1 - share) / (1 - usual)))

    centred = value - (np.bincount(owner, weights=value, minlength=len(starts)) / n)[owner]
    variance = np.bincount(owner, weights=centred ** 2, minlength=len(starts))
    lagged = np.bincount(owner[1:][within], weights=(centred[1:] * centred[:-1])[within], minlength=len(starts))
    related = np.abs(lagged / np.maximum(variance, 1e-9) + 1 / n) * np.sqrt(n) > UNRELATED

    both = even + often  # Fisher's way to join two tests: -log of the product of their chances
    result = (both - np.log1p(both)) / math.log(10)
    return np.where(related | ~(lower | upper), 0, np.maximum(result, 0))


def _long_strings(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of unbroken strings of letters, digits and signs of encodings."""
    inside = np.concatenate([_KIND[data] > 0, [False]])
    before = np.concatenate([[False], inside[:-1]])
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    stops = np.sort(np.concatenate([np.flatnonzero(~inside), bounds[1:]]))
    lengths = stops[np.searchsorted(stops, starts, side="right")] - starts
    long = lengths >= LEAST_LENGTH
    return starts[long], lengths[long]


def scan(texts: pa.Array) -> tuple[list, list]:
    """For each text, the spans by form and the strings tested for randomness."""
    hinted = {kind: np.asarray(pc.fill_null(pc.match_substring_regex(texts, hint), False)) for kind, hint in HINTS.items()}
    known = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(np.logical_or.reduce(list(hinted.values()))):
        known[i] = [{"start": start, "kind": kind, "end": end} for start, kind, end in spans_by_form(texts[i].as_py(), [k for k in FORMS if hinted[k][i]])]
    data, bounds = text_bytes(texts)
    starts, lengths = _long_strings(data, bounds)
    tested = [[] for _ in range(len(texts))]
    if len(starts):
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        text = np.searchsorted(bounds, starts, side="right") - 1
        first = characters[starts] - characters[bounds[text]]
        classes = np.searchsorted(LENGTH_CLASSES, lengths, side="right")
        levels = np.minimum(randomness(data, starts, lengths) * LEVELS_PER_DIGIT, TOP_LEVEL).astype(int)
        for i, start, length, group, level in zip(text.tolist(), first.tolist(), lengths.tolist(), classes.tolist(), levels.tolist()):
            if not any(span["start"] < start + length and start < span["end"] for span in known[i]):
                tested[i].append({"start": start, "end": start + length, "length_class": group, "level": level})
    return known, tested


def accepted_levels(tested: DataFrame, false_finds: float = FALSE_FINDS) -> dict[int, int]:
    """The lowest level of randomness to report, for each class of lengths that has one.

    Takes ``length_class, level`` of all tested strings. At a level, the number of
    ordinary strings expected to pass may be at most that share of those that do.
    """
    counts = tested.groupBy("length_class", "level").count()
    passing = counts.selectExpr("length_class", "level", "sum(count) OVER (PARTITION BY length_class) AS tested",
                                "sum(count) OVER (PARTITION BY length_class ORDER BY level DESC) AS passing")
    expected = F.col("tested") * F.pow(F.lit(10.0), -F.col("level") / LEVELS_PER_DIGIT)
    # At most one row per class of lengths.
    return {r.length_class: r.level for r in passing.where(expected <= false_finds * F.col("passing")).groupBy("length_class").agg(F.min("level").alias("level")).collect()}


def find_secrets(docs: DataFrame, false_finds: float = FALSE_FINDS) -> DataFrame:
    """``doc_id, spans``: every secret of every whole text.

    Spans have ``start``, ``kind`` and ``end`` in characters, the end excluded,
    sorted by start, then kind in the order ``assign``, ``access``, ``hex``,
    ``random``. A random-looking string that overlaps a span of a known form is not
    listed again. ``false_finds`` is the share of ``random`` spans that may be false.

    Null and empty texts have no spans. Each row is handled by itself, so repeated
    ids stay repeated; other columns are ignored. An empty table gives an empty result.
    """
    span = "array<struct<start: long, kind: string, end: long>>"
    string = "array<struct<start: long, end: long, length_class: int, level: int>>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])),
                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("length_class", pa.int32()), ("level", pa.int32())])))
        for piece in pieces(batches, "text", PIECE_BYTES):
            known, tested = scan(piece.column("text"))
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "known": pa.array(known, types[0]), "tested": pa.array(tested, types[1])})

    space = Workspace(docs.sparkSession)
    found = space.save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, f"doc_id long, known {span}, tested {string}"), "scanned")
    levels = accepted_levels(found.select(F.inline("tested")), false_finds)
    passes = lambda s: F.lit(False)
    if levels:
        limits = F.create_map(*[F.lit(v) for pair in levels.items() for v in pair])
        passes = lambda s: F.coalesce(s["level"] >= limits[s["length_class"]], F.lit(False))
    random = F.transform(F.filter("tested", passes), lambda s: F.struct(s["start"].alias("start"), F.lit(RANDOM).alias("kind"), s["end"].alias("end")))
    order = F.array(*[F.lit(kind) for kind in [*FORMS, RANDOM]])
    ranked = F.array_sort(F.transform(F.concat("known", random), lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", F.transform(ranked, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
