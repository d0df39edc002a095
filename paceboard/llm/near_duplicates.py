"""Near-duplicate documents by word shingles and HyperMinHash sketches.

A document is its set of 5-word shingles. A sketch splits the hashed shingles
into buckets and keeps, of each bucket's smallest hash, the number of leading
zeros and the bits that follow. Documents that agree in a band of registers are
candidates. An estimate from the sketches, corrected for chance collisions,
drops most false ones, and full sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.llm.batches import pieces
from paceboard.llm.components import connected_components
from paceboard.llm.storage import Workspace
from paceboard.llm.text_hash import mix, word_hashes

SHINGLE_WORDS = 5
PERCENT = 75
PIECE_BYTES = 1_000_000
BUCKET_BITS = 7
MANTISSA_BITS = 24
BAND = 4
REGISTERS = 1 << BUCKET_BITS
REST_BITS = 64 - BUCKET_BITS
# Documents of one block are compared with each other at once; larger groups are split into pairs of blocks.
BLOCK = 1024
COLUMNS = 1024
ROWS = 256
# Five standard errors of an estimate from 128 registers below the threshold.
DOUBTFUL = PERCENT / 100 - 5 * (0.75 * 0.25 / REGISTERS) ** 0.5


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in order, and the size of each text's set.

    A text with fewer words than a shingle has its whole sequence as its only
    element; a text without words has none.
    """
    words, owner = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    if len(words) >= SHINGLE_WORDS:
        n = len(words) - SHINGLE_WORDS + 1
        value = np.zeros(n, dtype=np.uint64)
        for i in range(SHINGLE_WORDS):
            value = mix(value + words[i:i + n])
        whole = owner[:n] == owner[SHINGLE_WORDS - 1:]
        shingles, holder = value[whole], owner[:n][whole]
    else:
        shingles, holder = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    ends = np.cumsum(np.bincount(holder, minlength=len(texts)))
    word_ends = np.cumsum(counts)
    sets, start = [], 0
    for i, end in enumerate(ends):
        if 0 < counts[i] < SHINGLE_WORDS:
            value = np.full(1, counts[i], dtype=np.uint64)
            for word in words[word_ends[i] - counts[i]:word_ends[i]]:
                value = mix(value + word)
            sets.append(value)
        else:
            sets.append(np.unique(shingles[start:end]))
        start = end
    return np.concatenate([*sets, shingles[:0]]), np.array([len(s) for s in sets], dtype=np.int64)


def sketches(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of registers per set; 0 marks an empty bucket."""
    result = np.zeros((len(sizes), REGISTERS), dtype=np.uint32)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    bucket = (values >> np.uint64(REST_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner * REGISTERS + bucket, prepend=-1))
    fraction, exponent = np.frexp((values[first] & np.uint64((1 << REST_BITS) - 1)).astype(np.float64))
    zeros = np.minimum(REST_BITS - exponent, 62).astype(np.uint32)
    mantissa = (np.maximum(fraction * 2 - 1, 0) * (1 << MANTISSA_BITS)).astype(np.uint32)
    result[owner[first], bucket[first]] = (zeros + np.uint32(1) << np.uint32(MANTISSA_BITS)) + np.minimum(mantissa, (1 << MANTISSA_BITS) - 1)
    return result


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketch pairs, less the agreement expected by chance."""
    used = (a > 0) | (b > 0)
    both = (a > 0) & (b > 0)
    # Two different minima agree in zeros with chance 1/3, then in every mantissa bit.
    chance = both.sum(axis=1) / 3 / (1 << MANTISSA_BITS)
    return np.clip(((a == b) & used).sum(axis=1) - chance, 0, None) / np.maximum(used.sum(axis=1), 1)


def document_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, sketch``; equal sets have equal keys."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            values, sizes = shingle_sets(piece.column("text"))
            ends = np.cumsum(sizes)
            keys = [hashlib.blake2b(values[e - n:e].tobytes(), digest_size=16).digest() if n else None for n, e in zip(sizes, ends)]
            rows = sketches(values, sizes)
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "n_shingles": pa.array(sizes), "set_key": pa.array(keys, pa.binary()),
                                   "sketch": pa.array([r.tobytes() for r in rows], pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, n_shingles long, set_key binary, sketch binary")


def shared_bands(distinct: DataFrame, space: Workspace) -> DataFrame:
    """``doc_id, band, b, n``: each band of registers that ``n`` sets share, and one of its members, ``b``.

    Takes ``doc_id, sketch`` of different sets. The chosen member depends on a hash
    that differs from band to band.
    """ 
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.stack([np.frombuffer(s, dtype=np.uint32) for s in batch.column("sketch").to_pylist()])
                bands = rows.reshape(len(rows), -1, BAND)
                keys = np.zeros(bands.shape[:2], dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
                for i in range(BAND):
                    keys = mix(keys + bands[:, :, i])
                at, _ = np.nonzero(bands.any(axis=2))
                yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(at)), "band": pa.array(keys[bands.any(axis=2)].view(np.int64))})

    banded = distinct.select("doc_id", "sketch").mapInArrow(read, "doc_id long, band long")
    # Both choices are stored before they are joined: then Spark can split the join of a band that a third of all documents share.
    chosen = banded.groupBy("band").agg(F.min(F.struct(F.xxhash64("doc_id", "band").alias("h"), "doc_id"))["doc_id"].alias("b"), F.count("*").alias("n")).where("n > 1")
    return space.save(banded.join(space.save(chosen, "bands"), "band"), "band-members")


def candidate_pairs(shared: DataFrame, space: Workspace) -> DataFrame:
    """Pairs ``a, b`` of each document and two members of each of its bands.

    They are the band's chosen member and the one that meets the most documents in
    all its bands. In a large group of edited copies, that one is closest to the
    text they come from, so most copies meet a document they are linked with. A
    large group costs two pairs per member and band; ``links_between_groups`` finds
    what these pairs miss.
    """
    met = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    closest = shared.select("doc_id", "band").join(met, "doc_id").groupBy("band").agg(F.max(F.struct("met", "doc_id"))["doc_id"].alias("b"))
    closest = space.save(closest, "central-members")
    pairs = shared.select("doc_id", "b").unionByName(shared.select("doc_id", "band").join(closest, "band").select("doc_id", "b"))
    return pairs.where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def _compare(pairs: DataFrame, column: str, score, threshold: float) -> DataFrame:
    """Pairs whose two binary columns reach a score."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score(batch.column("left"), batch.column("right"))
            keep = pa.array(scores >= threshold)
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), column: pa.array(scores)}).filter(keep)

    return pairs.select("a", "b", "left", "right").mapInArrow(read, f"a long, b long, {column} double")


def _estimates(left: pa.Array, right: pa.Array) -> np.ndarray:
    if not len(left):
        return np.zeros(0)
    return estimate(*(np.stack([np.frombuffer(s, dtype=np.uint32) for s in side.to_pylist()]) for side in (left, right)))


def _exact(left: pa.Array, right: pa.Array) -> np.ndarray:
    """1 for pairs of sets that meet the threshold, else 0; in whole numbers, so without rounding."""
    met = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_buffer(), dtype=np.uint64), np.frombuffer(b.as_buffer(), dtype=np.uint64)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        met.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
    return np.array(met, dtype=np.float64)


def _beside(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Bring a value of both documents to each pair."""
    left = values.select(F.col("doc_id").alias("a"), F.col(column).alias("left"))
    right = values.select(F.col("doc_id").alias("b"), F.col(column).alias("right"))
    return pairs.join(left, "a").join(right, "b")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, shingles`` of the wanted documents, from their whole texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            values, sizes = shingle_sets(piece.column("text"))
            ends = np.cumsum(sizes)
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "shingles": pa.array([values[e - n:e].tobytes() for n, e in zip(sizes, ends)], pa.binary())})

    # The wanted ids grow with the corpus, so they are shuffled at every size and never broadcast.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted.hint("merge"), "doc_id", "left_semi")
    return rows.mapInArrow(read, "doc_id long, shingles binary")


def _elements(sets: DataFrame) -> DataFrame:
    """``doc_id, component, size, shingle``: the elements of sets, one per row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces([batch], "shingles", PIECE_BYTES):
                sizes = np.asarray(pc.binary_length(piece.column("shingles")), dtype=np.int64) // 8
                repeated = [np.repeat(np.asarray(piece.column(name)), sizes) for name in ("doc_id", "component")]
                values = np.frombuffer(b"".join(piece.column("shingles").to_pylist()), dtype=np.int64)
                yield pa.record_batch([*repeated, np.repeat(sizes, sizes), values], names=["doc_id", "component", "size", "shingle"])

    return sets.select("doc_id", "component", "shingles").mapInArrow(read, "doc_id long, component long, size long, shingle long")


def merged_components(sets: list[np.ndarray], components: np.ndarray) -> np.ndarray:
    """For each set, the smallest component reachable by links among these sets and their components."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), count[column] > 1
    column = (np.cumsum(count > 1) - 1)[column[shared]]
    owner, order = owner[shared], np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        holds[owner[part], column[part] - start] = 1
        common += holds @ holds.T
    linked = np.zeros(common.shape, dtype=bool)
    for rows in (slice(i, i + ROWS) for i in range(0, len(sets), ROWS)):
        linked[rows] = (100 + PERCENT) * common[rows].astype(np.float64) >= PERCENT * (sizes[rows, None] + sizes[None, :])
    del common
    found = components.copy()
    while True:
        lowest = np.concatenate([np.where(linked[i:i + ROWS], found[None, :], found[i:i + ROWS, None]).min(axis=1) for i in range(0, len(sets), ROWS)])
        # All sets of a component move together.
        _, group = np.unique(components, return_inverse=True)
        best = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(best, group, lowest)
        if (best[group] == found).all():
            return found
        found = best[group]


def links_between_groups(docs: DataFrame, members: DataFrame, space: Workspace) -> DataFrame:
    """Links ``a, b`` between components, for every pair of documents that are linked but still apart.

    Takes ``doc_id, band, component`` of all documents that share a band. A linked
    document has at least 75 % of its shingles in documents of other components;
    one pass over the shingles of bands with several components finds those that
    do. They are compared with all others of their bands by their full sets. Only
    merged components are returned, so a large group makes few rows.
    """
    apart = lambda key, rows: rows.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select(key)
    mixed = space.save(members.join(apart("band", members), "band"), "mixed-bands")
    doubtful = space.save(mixed.select("doc_id", "component").distinct(), "doubtful")
    sets = space.save(_full_sets(docs, doubtful.select("doc_id")).join(doubtful.hint("merge"), "doc_id"), "doubtful-sets")
    elements = space.save(_elements(sets), "elements")
    foreign = space.save(apart("shingle", elements), "foreign-shingles")
    near = elements.join(foreign.hint("merge"), "shingle", "left_semi").groupBy("doc_id").agg(F.count("*").alias("n"), F.any_value("size").alias("size")).where(100 * F.col("n") >= PERCENT * F.col("size"))
    near = space.save(mixed.join(near.select("doc_id").hint("merge"), "doc_id"), "near-others")

    bands = near.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")).where("low < high").select("band", "blocks")
    blocks = near.join(bands, "band").select("doc_id", "component", "band", F.pmod(F.xxhash64("doc_id"), "blocks").alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    tiles = space.save(blocks.select("doc_id", "component", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("tile")), "tiles")
    # Small bands share a call of the comparison, which still compares documents only within their band.
    calls = tiles.count() // BLOCK + 1

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(table.column("tile")), kind="stable")
        tile, component = np.asarray(table.column("tile"))[order], np.asarray(table.column("component"))[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(tile)) + 1, [len(tile)]])
        shingles = table.column("shingles")
        sets = lambda rows: [np.frombuffer(shingles[int(i)].as_buffer(), dtype=np.uint64) for i in rows]
        lowest = np.concatenate([merged_components(sets(order[a:b]), component[a:b]) for a, b in zip(cuts[:-1], cuts[1:])])
        pairs = np.unique(np.stack([component, lowest], axis=1)[component != lowest], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return tiles.join(sets.select("doc_id", "shingles").hint("merge"), "doc_id").groupBy(F.pmod("tile", F.lit(calls))).applyInArrow(compare, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of every document.

    Takes ``doc_id`` (unique) and ``text``; returns ``doc_id, n_shingles,
    component_id, kept``. Two documents are linked when their shingle sets share
    at least 75 % of their union. ``component_id`` is the smallest ``doc_id``
    reachable by links, and that document is ``kept``. Null texts and texts
    without words are linked with nothing. Equal sets form one class, and only one
    document of a class is compared with others.

    Links are confirmed in three steps. First each document's most similar
    candidate is checked. Then every other candidate pair is checked whose
    documents are still in different groups; links inside a group change nothing.
    Last, documents that may still be linked with another group are compared with
    all others that share a band of their sketches.
    """
    space = Workspace(docs.sparkSession)
    all_docs = space.save(document_sketches(docs), "sketches")
    classes = space.save(all_docs.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("doc_id", "sketch")).alias("first")).select("set_key", "first.*"), "classes")
    shared = shared_bands(classes, space)
    pairs = candidate_pairs(shared, space)
    likely = space.save(_compare(_beside(pairs, classes, "sketch"), "similarity", _estimates, DOUBTFUL), "likely-pairs")
    sets = space.save(_full_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), "full-sets")

    best = likely.groupBy("a").agg(F.max(F.struct("similarity", "b"))["b"].alias("b"))
    links = space.save(_compare(_beside(best, sets, "shingles"), "met", _exact, 1.0).select("a", "b"), "links-1")
    groups = connected_components(links, space, "groups-1")
    left = groups.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    right = groups.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    apart = likely.select("a", "b").join(best.select("a", F.col("b").alias("tried")), "a").where("b <> tried").join(left, "a", "left").join(right, "b", "left").where(
        "coalesce(group_a, a) <> coalesce(group_b, b)")
    more = space.save(_compare(_beside(apart.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), sets, "shingles"), "met", _exact, 1.0).select("a", "b"), "links-2")
    groups = connected_components(links.unionByName(more), space, "groups-2")

    members = shared.select("doc_id", "band").join(groups.hint("merge"), F.col("doc_id") == F.col("node"), "left").select("doc_id", "band", F.coalesce("component", "doc_id").alias("component"))
    merged = connected_components(links_between_groups(docs, space.save(members, "members"), space), space, "groups-3")
    named = classes.select("set_key", F.col("doc_id").alias("first")).join(groups, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component_id"))
    merged = merged.select(F.col("node").alias("component_id"), F.col("component").alias("merged_id"))
    named = named.join(merged, "component_id", "left").select("set_key", F.coalesce("merged_id", "component_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return all_docs.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, all columns kept."""
    dropped = group_near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
