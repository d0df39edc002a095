"""Token ids of a corpus in compressed, searchable shards (wavelet matrices).

A wavelet matrix stores n ids as one plane of n bits per binary digit. Counts
of ones kept beside the planes answer ``access``, ``rank`` and ``select``
without unpacking the shard.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceboard.llm.batches import pieces
from paceboard.llm.storage import Workspace, open_store, scatter
from paceboard.llm.tokens import PIECE_BYTES, encoder, with_end

MAGIC = b"WVMX0001"
BLOCK = 64  # bytes of a plane between two stored counts
SHARD_IDS = 1 << 22


class WaveletMatrix:
    """A fixed sequence of non-negative integers with rank and select."""

    def __init__(self, n: int, alphabet: np.ndarray, planes: list[np.ndarray], zeros: list[int], ones: list[np.ndarray]):
        self.n, self.alphabet, self.planes, self.zeros, self.ones = n, alphabet, planes, zeros, ones

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        """Planes hold places in the sequence's own sorted alphabet, so few distinct values need few planes."""
        values = np.asarray(values)
        seen = np.zeros(int(values.max(initial=0)) + 1, dtype=bool)
        seen[values] = True
        alphabet = np.flatnonzero(seen)
        places = np.zeros(len(seen), dtype=np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
        places[alphabet] = np.arange(len(alphabet))
        values = places[values]
        planes, zeros, ones = [], [], []
        for level in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = (values & values.dtype.type(1 << level)) != 0
            planes.append(np.packbits(bits))
            ones.append(_counts(planes[-1]))
            low = values.take(np.flatnonzero(~bits))
            zeros.append(len(low))
            values = np.concatenate([low, values.take(np.flatnonzero(bits))])
        return cls(len(values), alphabet, planes, zeros, ones)

    def _ones_before(self, level: int, i: int) -> int:
        plane, byte = self.planes[level], i >> 3
        block = byte // BLOCK
        count = int(self.ones[level][block]) + int(np.bitwise_count(plane[block * BLOCK:byte]).sum())
        return count + (int(plane[byte]) >> (8 - (i & 7))).bit_count() if i & 7 else count

    def access(self, i: int) -> int:
        """The value at position i."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit, before = (int(plane[i >> 3]) >> (7 - (i & 7))) & 1, self._ones_before(level, i)
            i = self.zeros[level] + before if bit else i - before
            value = value << 1 | bit
        return int(self.alphabet[value])

    def _range(self, place: int, i: int) -> tuple[int, int]:
        """Where a letter's occurrences before i stand after the last plane."""
        first = 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, first), self._ones_before(level, i)
            bit = place >> (len(self.planes) - 1 - level) & 1
            first, i = (self.zeros[level] + a, self.zeros[level] + b) if bit else (first - a, i - b)
        return first, i

    def rank(self, value: int, i: int) -> int:
        """How often the value occurs before position i."""
        place = int(np.searchsorted(self.alphabet, value))
        if place == len(self.alphabet) or self.alphabet[place] != value:
            return 0
        first, last = self._range(place, i)
        return last - first

    def count(self, value: int) -> int:
        return self.rank(value, self.n)

    def select(self, value: int, k: int) -> int:
        """Position of the value's occurrence number k, from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError("no such occurrence")
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle + 1) > k else (middle + 1, high)
        return low

    def values(self, dtype: np.dtype = np.dtype("<u4")) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        result = np.zeros(self.n, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for place, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.n).view(bool)
            zeros = self.zeros[len(self.planes) - 1 - place]
            above = np.empty_like(result)
            above[np.flatnonzero(~bits)] = result[:zeros]
            above[np.flatnonzero(bits)] = result[zeros:] | result.dtype.type(1 << place)
            result = above
        return self.alphabet.astype(dtype)[result] if self.n else result.astype(dtype)


def _counts(plane: np.ndarray) -> np.ndarray:
    """Ones before each block of a plane."""
    full = np.concatenate([plane, np.zeros(-len(plane) % BLOCK, dtype=np.uint8)]).view(np.uint64)
    per_block = np.bitwise_count(full).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
    return np.concatenate([[0], np.cumsum(per_block)]).astype("<u4")


def dump_shard(ids: np.ndarray, doc_ids: list, counts: np.ndarray) -> bytes:
    """One shard's file: a header, documents and their lengths, then planes with their counts."""
    matrix = WaveletMatrix.build(ids)
    head = json.dumps({"n": matrix.n, "zeros": matrix.zeros, "letters": len(matrix.alphabet), "doc_ids": doc_ids}).encode()
    body = [np.asarray(counts, dtype="<u4").tobytes(), matrix.alphabet.astype("<u4").tobytes()]
    for plane, ones in zip(matrix.planes, matrix.ones):
        body += [plane.tobytes(), ones.tobytes()]
    head = zlib.compress(head)
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, *body])


def load_shard(data: bytes) -> tuple[WaveletMatrix, list, np.ndarray]:
    """The matrix, document ids and lengths of a shard's file."""
    if data[:8] != MAGIC:
        raise ValueError("not a wavelet shard")
    (size,) = struct.unpack_from("<I", data, 8)
    head = json.loads(zlib.decompress(data[12:12 + size]))
    at, n = 12 + size, head["n"]
    width = (n + 7) // 8

    def take(dtype: str, items: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, dtype=dtype, count=items, offset=at)
        at += found.nbytes
        return found

    counts = take("<u4", len(head["doc_ids"]))
    alphabet = take("<u4", head["letters"])
    planes, ones = [], []
    for _ in head["zeros"]:
        planes.append(take("u1", width))
        ones.append(take("<u4", -(-width // BLOCK) + 1))
    return WaveletMatrix(n, alphabet, planes, head["zeros"], ones), head["doc_ids"], counts


def write_token_shards(docs: DataFrame, space: Workspace, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all documents and store them in ascending ``doc_id`` order.

    Takes ``doc_id`` and ``text`` (null: empty). Returns one row per shard:
    ``folder, file, part, shard, n_tokens``; ``part, shard`` is the corpus order.
    A shard holds whole documents and about ``SHARD_IDS`` ids.
    """
    folder = space.folder("token-shards")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_store(folder)
        part, shard = TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, list, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            nonlocal shard, held
            name = f"{part:06d}-{shard:04d}-{uuid.uuid4().hex}.wm"
            ids = np.concatenate([h[0] for h in held])
            with fs.open_output_stream(f"{path}/{name}") as out:
                out.write(dump_shard(ids, [d for h in held for d in h[1]], np.concatenate([h[2] for h in held])))
            held, shard = [], shard + 1
            return pa.record_batch({"file": [name], "part": pa.array([part], pa.int32()),
                                    "shard": pa.array([shard - 1], pa.int32()), "n_tokens": pa.array([len(ids)], pa.int64())})

        for piece in pieces(batches, "text", PIECE_BYTES // 2):
            ids, counts = encoder(tokenizer, False).encode(piece.column("text"))
            held.append((with_end(ids, counts, end_id), piece.column("doc_id").to_pylist(), counts + 1))
            if sum(len(h[0]) for h in held) >= SHARD_IDS // 2:
                yield flush()
        if held:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = rows.mapInArrow(write, "file string, part int, shard int, n_tokens long")
    return space.save(written, "token-shard-list").withColumn("folder", F.lit(folder))


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Documents of a list of shards: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all earlier documents, over all shards.
    """
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = scatter(shards.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))), "file")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                fs, path = open_store(row.folder)
                with fs.open_input_stream(f"{path}/{row.file}") as source:
                    matrix, doc_ids, counts = load_shard(source.read())
                ids = matrix.values()
                stops = np.cumsum(counts, dtype=np.int64)
                starts = stops - counts
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, stops)]
                yield pd.DataFrame({"doc_id": pd.array(doc_ids, dtype="Int64"), "start": row.first + starts,
                                    "n_tokens": counts.astype("int64"), "ids_crc32": np.array(sums, dtype="int64")})

    return placed.select("folder", "file", "first").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the corpus to wavelet shards and list its documents as read back from them.

    Repeated document ids stay separate documents; null ids come first; an empty
    table gives an empty result.
    """
    return read_token_shards(write_token_shards(docs, Workspace(docs.sparkSession), tokenizer, end_id))
