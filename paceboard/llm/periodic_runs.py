"""Periodic runs of words: stretches that repeat one phrase four times or more.

The words of many texts form one sequence of numbers. At each scale, a block of
2^k words is compared with the text that follows at every distance from 2^k up to
twice that. The sum of squared differences is 0 where the block occurs again; it
needs only sums of squares and a correlation, which a number-theoretic transform
(a Fourier transform in whole numbers modulo a prime) gives exactly. A run with a
period of that length holds such a block and its next occurrence, so every run is
found. The distances that were found are extended to whole runs word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.llm.batches import pieces, spread
from paceboard.llm.text_hash import Spans, mix, text_bytes, word_bounds

REPEATS = 4
LEAST_WORDS = 6
PIECE_BYTES = 4_000_000
CHUNK = 1 << 17
PRIME = 7 * (1 << 20) + 1
GENERATOR = 3
LARGEST_BLOCK = 1 << 19
# Products of two residues, added up so often, stay exact in double precision.
DIRECT = 256


def _reduced(values: np.ndarray) -> np.ndarray:
    """Residues around 0, in place."""
    values -= np.rint(values * (1 / PRIME)) * PRIME
    return values


@cache
def _roots(size: int) -> np.ndarray:
    """Powers of a root of unity of that order."""
    root, powers = pow(GENERATOR, (PRIME - 1) // size, PRIME), np.ones(1, dtype=np.int64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return _reduced(powers.astype(np.float64))


@cache
def _factors(rows: int, columns: int, size: int) -> np.ndarray:
    return _roots(size)[np.outer(np.arange(rows), np.arange(columns)) % size]


def transform(values: np.ndarray, size: int, first: int = 0) -> np.ndarray:
    """The transform of each row, filled up with zeros to ``size``, from column ``first`` on."""
    if size <= DIRECT:
        return _reduced(values @ _factors(size, size, size)[:values.shape[1], first:])
    if values.shape[1] < size:
        values = np.pad(values, ((0, 0), (0, size - values.shape[1])))
    rest = size // DIRECT
    inner = _reduced(_factors(DIRECT, DIRECT, DIRECT) @ values.reshape(-1, DIRECT, rest))
    inner = _reduced(inner * _factors(DIRECT, rest, size))
    outer = transform(inner.reshape(-1, rest), rest).reshape(-1, DIRECT, rest)
    return outer.transpose(0, 2, 1).reshape(-1, size)[:, first:]


def repeated_blocks(codes: np.ndarray, block: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of aligned blocks, and distances from ``shift * block`` up to a block more at which they occur again.

    ``codes`` are residues. Equal blocks are always found; different ones appear to
    be equal with a chance of 1 in ``PRIME``.
    """
    count = len(codes) // block
    padded = np.concatenate([codes[:count * block], np.zeros((shift + 2) * block)])
    squares = np.concatenate([[0], np.cumsum(_reduced(padded ** 2))])
    sums = (squares[block:] - squares[:-block])[:(count + shift + 1) * block].reshape(-1, block)
    rows, size, found = padded.reshape(-1, block), 2 * block, []
    for start in range(0, count, max(1, CHUNK // block)):
        end = min(count, start + max(1, CHUNK // block))
        spectra = transform(rows[start:end + shift + 1], size)
        window = spectra[shift:-1].copy()
        window[:, 1::2] *= -1
        window += spectra[shift + 1:]
        product = _reduced(spectra[:end - start] * np.concatenate([window[:, :1], window[:, :0:-1]], axis=1))
        correlation = transform(product, size, block)
        differences = _reduced(_reduced(sums[start:end, :1] + sums[start + shift:end + shift]) * size - 2 * correlation)
        at, distance = np.nonzero(differences == 0)
        found.append(((at + start) * block, distance + shift * block))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2


def extend(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all long enough stretches with this period in the given texts.

    Each text ends with a word found nowhere else, which no stretch holds.
    """
    places = spread(starts, lengths)
    same = np.concatenate([[False], words[places] == words[np.minimum(places + period, len(words) - 1)], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    first, after = edges[::2], edges[1::2]
    long = after - first + period >= max(LEAST_WORDS, REPEATS * period)
    return places[first[long]], (after - first + period)[long]


def find_runs(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, largest_block: int = LARGEST_BLOCK) -> np.ndarray:
    """Rows of start, length and smallest period, sorted by start, then period.

    ``words`` holds a number per word, ``starts`` and ``lengths`` the texts in it,
    each with a last word of its own that is found nowhere else.
    """
    codes = _reduced((words % np.uint64(PRIME)).astype(np.float64))
    runs = np.zeros((0, 3), dtype=np.int64)
    block, shift = 1, 1
    while True:
        long = lengths > max(LEAST_WORDS, REPEATS * block * shift)
        if not long.any():
            break
        places = spread(starts[long], lengths[long])
        at, distance = repeated_blocks(codes[places], block, shift)
        at = places[at]
        # Inside a run that is known, a block also occurs again at multiples of the run's period.
        reach = np.zeros(len(words), dtype=np.int64)
        np.maximum.at(reach, runs[:, 0], runs[:, 0] + runs[:, 1])
        new = at + distance + block > np.maximum.accumulate(reach)[at]
        at, distance = at[new], distance[new]
        text = np.searchsorted(starts, at, side="right") - 1
        for period in np.unique(distance):
            own = np.unique(text[distance == period])
            first, length = extend(words, starts[own], lengths[own], period)
            runs = np.concatenate([runs, np.stack([first, length, np.full(len(first), period)], axis=1)])
        block, shift = (block * 2, 1) if block < largest_block else (block, shift + 1)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also has the multiples of its period; only the smallest counts.
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, per_text: np.ndarray) -> pa.Array:
    """Texts of the given words, one space between them."""
    sizes = ends - starts + 1
    letters = np.append(data, np.uint8(32))[spread(starts, sizes)]
    spaces = np.cumsum(sizes) - 1
    letters[spaces] = 32
    last = np.cumsum(per_text)[per_text > 0] - 1
    letters = np.delete(letters, spaces[last])
    counted = np.zeros(len(per_text) + 1, dtype=np.int64)
    totals = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(per_text)])]
    counted[1:] = np.diff(totals) - (per_text > 0)
    return pa.LargeStringArray.from_buffers(len(per_text), pa.py_buffer(np.cumsum(counted)), pa.py_buffer(letters)).cast(pa.string())


def runs_of_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, and its words without the repeats."""
    data, bounds = text_bytes(texts)
    starts, ends = word_bounds(data, bounds)
    counts = np.diff(np.searchsorted(starts, bounds))
    places = np.arange(len(starts)) + np.repeat(np.arange(len(counts)), counts)
    words = mix(np.arange(len(starts) + len(counts), dtype=np.uint64))  # what stays of these ends the texts
    words[places] = Spans(data).hash(starts, ends)
    lengths = counts + 1
    firsts = np.cumsum(lengths) - lengths
    runs = find_runs(words, firsts, lengths)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[places] == 0
    text = np.searchsorted(firsts, runs[:, 0], side="right") - 1
    listed = pa.StructArray.from_arrays([runs[:, 0] - firsts[text], runs[:, 1], runs[:, 2]], ["start", "length", "period"])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(counts)))]).astype(np.int32)
    owner = np.repeat(np.arange(len(counts)), counts)
    return pa.ListArray.from_arrays(offsets, listed), _joined(data, starts[kept], ends[kept], np.bincount(owner[kept], minlength=len(counts)))


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: the periodic runs of every whole text, and the text without their repeats.

    A run is a stretch of words in which words ``period`` apart are equal, with the
    smallest such period, of at least 6 words and 4 periods, that neither neighbour
    extends. Runs list ``start`` (a word's number from 0), ``length`` and ``period``
    in words, by start, then period. ``collapsed`` joins by one space the words
    that no run holds after its first period.

    Words are what stands between white space, compared letter by letter. Null and
    empty texts have no runs and an empty ``collapsed``. Each row is handled by
    itself, so repeated ids stay repeated; other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            runs, collapsed = runs_of_texts(piece.column("text"))
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "runs": runs, "collapsed": collapsed})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
