"""Vectorised hashes of words and byte spans of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB = 1 << 18  # bytes of text whose hashes are worked out at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {"base": np.ones(1, dtype=np.uint64), "inverse": np.ones(1, dtype=np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        # Room to spare, so that slightly longer texts do not build it anew each time.
        steps = np.full(1 << max(20, (n - 1).bit_length()), _BASE if kind == "base" else _INVERSE)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, out=steps)
    return _powers[kind][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Spans:
    """Hashes of any byte spans of a buffer, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        own = self.sums[1:]  # filled in place, as every array of this length weighs eight times the text
        for low in range(0, len(data), SLAB):
            own[low:low + SLAB] = _LETTERS[data[low:low + SLAB]]
        own *= _power("base", len(data))
        np.cumsum(own, out=own)
        self.inverse = _power("inverse", len(data) + 1)

    def hash(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one buffer, and where each text starts and the last ends."""
    texts = pc.fill_null(texts, "")
    lengths = np.asarray(pc.binary_length(texts), dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.cast(pa.binary())), b"")[0]
    return np.frombuffer(joined.as_buffer() if len(texts) else b"", dtype=np.uint8), bounds


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a buffer of texts starts and ends.

    Words are runs of anything but the bytes 32 and 9 to 13; none crosses texts.
    """
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1] if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) & ~cut[1:] if len(data) else inside
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with A-Z lower-cased, and the number of the text that holds it."""
    data, bounds = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends = word_bounds(data, bounds)
    return Spans(data).hash(starts, ends), np.searchsorted(bounds, starts, side="right") - 1
