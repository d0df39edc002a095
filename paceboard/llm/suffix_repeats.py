"""Remove passages that an earlier document holds, byte by byte, with suffix arrays.

A passage counts from 50 bytes. Every 50-byte window is filed under its anchor:
the gram in it with the smallest hash. Equal windows have equal anchors, so

1. neighbouring windows with one anchor form a block, and short hashes of all
   blocks are compared first. A block that an earlier document holds as a whole is
   settled; an anchor that no other document has drops out.
2. Blocks that share only their anchor are cut out of the texts and sorted in
   suffix arrays, one per range of anchors. Two-stage sorting sorts only suffixes
   that are smaller than their successors and induces the others from them.
   Adjacent common prefixes of 50 bytes then show equal windows.
3. Blocks of anchors with very many different blocks are cut into runs, smaller blocks
   that are filed under a longer gram. Runs that an earlier document holds as a whole
   are settled, and longer grams that no other document has drop out. The others go to
   the suffix arrays too. Only where a longer gram still has very many different runs,
   single windows are compared by hash, with the smallest document of each window found
   by a partial aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.llm.batches import pieces, spread
from paceboard.llm.storage import Workspace
from paceboard.llm.text_hash import SLAB, Spans, mix, text_bytes

LENGTH = 50
GRAM = 22
LONG_GRAM = 36
PIECE_BYTES = 4_000_000
MANY_BLOCKS = 200  # different blocks of one anchor that still go to one suffix array
MANY_RUNS = 5_000  # different runs of one longer gram, of at most 64 bytes each, that still go to one suffix array
SHORT = np.uint64(24)  # bits cut from hashes of blocks; 40 are left, beside the anchor's
ENTRY = np.dtype([("anchor", "V5"), ("block", "V5"), ("doc", "<u2")])
HELD, SORT, HASH = 0, 1, 2


def anchored_blocks(data: np.ndarray, bounds: np.ndarray, spans: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of windows with the same anchor: text, first and last window, and the anchor's hash."""
    windows = len(data) - LENGTH + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low = np.empty(windows, dtype=np.uint64)
    for start in range(0, windows, SLAB):
        stop = min(start + SLAB, windows)
        part = spans.hash(slice(start, stop + LENGTH - GRAM), slice(start + GRAM, stop + LENGTH))
        width, have = LENGTH - GRAM + 1, 1
        while have < width:  # smallest hash of ever longer stretches
            step = min(have, width - have)
            part, have = np.minimum(part[:len(part) - step], part[step:]), have + step
        low[start:stop] = part
    new = np.concatenate([[True], low[1:] != low[:-1]])
    new[bounds[:-1][bounds[:-1] < windows]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(bounds, first, side="right") - 1
    last = np.minimum(np.append(first[1:], windows) - 1, bounds[text + 1] - LENGTH)
    whole = first <= last
    return text[whole], first[whole], last[whole], low[first[whole]]


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes >> SHORT


def _bytes5(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)[:, :5]).view("V5").ravel()


def _numbers(values: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(values), 8), dtype=np.uint8)
    wide[:, :5] = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def _key(anchor: np.ndarray, block: np.ndarray) -> np.ndarray:
    """One number for a block, from its shortened hashes."""
    return (mix(anchor) + block).view(np.int64)


def pack_blocks(rows: np.ndarray, ids: np.ndarray) -> tuple[bytes, bytes]:
    """The ids of the documents that some blocks name, and the blocks, which name them by place.

    Ids of other documents stay out: they would go to every range, and there are more ranges the larger the corpus is.
    """
    own, rows = np.unique(rows["doc"]), rows.copy()
    rows["doc"] = np.searchsorted(own, rows["doc"])
    return ids[own].astype("<i8").tobytes(), rows.tobytes()


def _send_blocks(buckets: int):
    """Shortened hashes of all blocks, packed by range of anchors."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            for low in range(0, piece.num_rows, 1 << 16):
                part = piece.slice(low, 1 << 16)
                data, bounds = text_bytes(part.column("text"))
                spans = Spans(data)
                text, first, last, anchor = anchored_blocks(data, bounds, spans)
                ids = np.asarray(part.column("doc_id"))
                block = _short(spans.hash(first, last + LENGTH))
                bucket = (anchor % np.uint64(buckets)).astype(np.int64)
                anchor = _short(anchor)
                # Equal blocks of this piece: the smallest document speaks for them, the others are settled here.
                order = np.lexsort((ids[text], block, anchor, bucket))
                text, anchor, block, bucket = text[order], anchor[order], block[order], bucket[order]
                again = np.zeros(len(order), dtype=bool)
                again[1:] = (anchor[1:] == anchor[:-1]) & (block[1:] == block[:-1]) & (bucket[1:] == bucket[:-1])
                speaks = np.flatnonzero(~again)
                settled = again & (ids[text] > ids[text[speaks]][np.cumsum(~again) - 1]) if len(order) else again
                rows = np.empty(len(order), dtype=ENTRY)
                rows["anchor"], rows["block"], rows["doc"] = _bytes5(anchor), _bytes5(block), text
                sent = rows[speaks]
                cuts = np.searchsorted(bucket[speaks], np.arange(buckets + 1))
                numbers = [i for i in range(buckets) if cuts[i] < cuts[i + 1]]
                packs = [pack_blocks(sent[cuts[i]:cuts[i + 1]], ids) for i in numbers]
                if settled.any():
                    numbers.append(buckets + int(ids[0]) % buckets)
                    packs.append(pack_blocks(rows[settled], ids))
                docs, blobs = zip(*packs) if packs else ((), ())
                yield pa.record_batch({"bucket": pa.array(numbers, pa.int32()), "docs": pa.array(docs, pa.binary()), "blocks": pa.array(blobs, pa.binary())})

    return read


def _compare_blocks(buckets: int):
    """What each document has to know of its blocks: ``doc_id, block, state``."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        entries = [np.frombuffer(b, dtype=ENTRY) for b in frame["blocks"]]
        doc = np.concatenate([np.frombuffer(d, dtype="<i8")[e["doc"]] for d, e in zip(frame["docs"], entries)])
        anchor, block = (_numbers(np.concatenate([e[name] for e in entries])) for name in ("anchor", "block"))
        if frame["bucket"].iloc[0] >= buckets:
            return pd.DataFrame({"doc_id": doc, "block": _key(anchor, block), "state": np.full(len(doc), HELD, dtype="int32")})
        order = np.lexsort((doc, block, anchor))
        doc, anchor, block = doc[order], anchor[order], block[order]
        new_anchor = np.diff(anchor, prepend=anchor[:1] + np.uint64(1)) != 0
        new_block = new_anchor | (np.diff(block, prepend=block[:1]) != 0)
        starts, group = np.flatnonzero(new_anchor), np.cumsum(new_anchor) - 1
        blocks = np.add.reduceat(new_block.astype(np.int64), starts)[group]
        shared = (np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts))[group]
        state = np.where(doc > doc[np.flatnonzero(new_block)][np.cumsum(new_block) - 1], HELD, np.where(blocks > MANY_BLOCKS, HASH, SORT))
        tell = shared & ((state == HELD) | (new_block & (blocks > 1)))
        return pd.DataFrame({"doc_id": doc[tell], "block": _key(anchor, block)[tell], "state": state[tell].astype("int32")})

    return compare


def _runs(windows: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last window of each unbroken run of windows."""
    new = np.concatenate([[True], (np.diff(windows) != 1) | (np.diff(text) != 0)])[:len(windows)]
    ends = np.concatenate([new[1:], [True]])[:len(windows)]
    return text[new], windows[new], windows[ends]


def window_runs(spans: Spans, windows: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring windows whose smallest longer gram is the same: text, first and last window, and that gram."""
    gram = spans.hash(windows, windows + LONG_GRAM)
    for i in range(1, LENGTH - LONG_GRAM + 1):
        np.minimum(gram, spans.hash(windows + i, windows + i + LONG_GRAM), out=gram)
    new = np.concatenate([[True], (np.diff(windows) != 1) | (np.diff(text) != 0) | (gram[1:] != gram[:-1])])[:len(windows)]
    at = np.flatnonzero(new)
    return text[at], windows[at], windows[np.append(at[1:], len(windows))[:len(at)] - 1], gram[at].view(np.int64)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settled spans of each document, and the blocks that have to be compared further."""
    for piece in pieces(batches, "text", PIECE_BYTES):
        data, bounds = text_bytes(piece.column("text"))
        spans = Spans(data)
        text, first, last, anchor = anchored_blocks(data, bounds, spans)
        keys = _key(_short(anchor), _short(spans.hash(first, last + LENGTH)))
        known = piece.column("known")
        lengths = np.asarray(known.value_lengths())
        told = known.flatten()
        owner, told_keys, told_state = np.repeat(np.arange(piece.num_rows), lengths), np.asarray(told.field("block")), np.asarray(told.field("state"))
        order = np.lexsort((told_keys, owner))
        owner, told_keys, told_state = owner[order], told_keys[order], told_state[order]
        # Find each block among what its document was told.
        mine = mix(keys.view(np.uint64) + text.astype(np.uint64))
        theirs = mix(told_keys.view(np.uint64) + owner.astype(np.uint64))
        order = np.argsort(theirs)
        theirs, told_state = theirs[order], told_state[order]
        at = np.minimum(np.searchsorted(theirs, mine), max(len(theirs) - 1, 0))
        state = np.where(theirs[at] == mine, told_state[at], -1) if len(theirs) else np.full(len(mine), -1)
        # Equal windows of this piece: the smallest document sends all its own, as an earlier one may lie elsewhere; the others are settled here.
        ids = np.asarray(piece.column("doc_id"))
        hashed = np.flatnonzero(state == HASH)
        windows = spread(first[hashed], last[hashed] - first[hashed] + 1)
        holder = np.repeat(text[hashed], last[hashed] - first[hashed] + 1)
        hashes = spans.hash(windows, windows + LENGTH)
        order = np.lexsort((ids[holder], hashes))
        new = np.concatenate([[True], np.diff(hashes[order]) != 0])[:len(order)]
        settled = np.zeros(len(order), dtype=bool)
        settled[order] = ids[holder[order]] > ids[holder[order[new]]][np.cumsum(new) - 1]
        runs = _runs(windows[settled], holder[settled])
        held = np.flatnonzero(state == HELD)
        held_text = np.concatenate([text[held], runs[0]])
        held_spans = np.stack([np.concatenate([first[held], runs[1]]), np.concatenate([last[held], runs[2]]) + LENGTH], axis=1)
        order = np.argsort(held_text, kind="stable")
        held_text, held_spans = held_text[order], held_spans[order]
        # A run of windows goes out once, with all places where its document has it.
        run_text, run_first, run_last, gram = window_runs(spans, windows[~settled], holder[~settled])
        content = spans.hash(run_first, run_last + LENGTH).view(np.int64)
        order = np.lexsort((content, run_text))
        run_text, run_first, run_last, gram, content = (x[order] for x in (run_text, run_first, run_last, gram, content))
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(content) != 0) | (np.diff(run_text) != 0)])[:len(content)])
        ends, places = np.append(begins[1:], len(content)), (run_first - bounds[run_text]).tolist()
        sort = np.flatnonzero(state == SORT)
        cuts = lambda owner: np.searchsorted(owner, np.arange(piece.num_rows + 1))
        of_held, of_sort, of_run = cuts(held_text), cuts(text[sort]), cuts(run_text[begins])
        rows = []
        for i, doc_id in enumerate(ids.tolist()):
            base, own, wide = bounds[i], sort[of_sort[i]:of_sort[i + 1]], slice(of_run[i], of_run[i + 1])
            rows.append({
                "doc_id": doc_id, "held": (held_spans[of_held[i]:of_held[i + 1]] - base).astype("<i8").tobytes(),
                "blocks": [{"anchor": int(a), "starts": [int(b - base)], "bytes": data[b:e + LENGTH].tobytes()} for a, b, e in zip(anchor[own].view(np.int64), first[own], last[own])] + [
                    {"anchor": int(gram[b]), "content": int(content[b]), "starts": places[b:e], "bytes": data[run_first[b]:run_last[b] + LENGTH].tobytes()} for b, e in zip(begins[wide], ends[wide])],
            })
        yield pa.RecordBatch.from_pylist(rows, schema=CUT)


# Only runs have a ``content``, a hash of their bytes.
CUT = pa.schema([("doc_id", pa.int64()), ("held", pa.binary()),
                 ("blocks", pa.list_(pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("starts", pa.list_(pa.int64())), ("bytes", pa.binary())])))])
CUT_SQL = "doc_id long, held binary, blocks array<struct<anchor: long, content: long, starts: array<long>, bytes: binary>>"


def suffix_array(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes at least, by two-stage sorting."""
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    # A suffix is small if its next different byte is larger; the end counts as smaller than any byte.
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    following = change[np.searchsorted(change, np.arange(n))]
    small = np.zeros(n, dtype=bool)
    inner = following < n - 1
    small[inner] = data[following[inner]] < data[following[inner] + 1]
    direct = np.flatnonzero(small)
    width = -(-depth // 8) * 8
    padded = np.concatenate([data, np.zeros(width, dtype=np.uint8)])
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, width)[direct]).view(">u8").astype(np.uint64)
    direct = direct[np.lexsort(words.T[::-1])]
    by_byte = np.argsort(data[direct], kind="stable")
    direct = direct[by_byte]
    cuts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[n - 1]].append(np.array([n - 1]))
    result = []
    for byte in range(256):
        level = np.concatenate([*waiting[byte], direct[:0]])
        found = []
        while len(level):
            found.append(level)
            level = level[level > 0] - 1
            level = level[(data[level] == byte) & ~small[level]]
        whole = np.concatenate([*found, direct[cuts[byte]:cuts[byte + 1]]])
        result.append(whole)
        before = whole[whole > 0] - 1
        before = before[~small[before] & (data[before] > byte)]
        values = data[before]
        order = np.argsort(values, kind="stable")
        before, values = before[order], values[order]
        for value in np.unique(values):
            waiting[value].append(before[np.searchsorted(values, value):np.searchsorted(values, value, side="right")])
    return np.concatenate(result)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Common prefix of each suffix with the one before it in the order, up to ``depth`` bytes."""
    padded = np.concatenate([data, np.zeros(depth, dtype=np.uint8)])
    view, result = np.lib.stride_tricks.sliding_window_view(padded, depth), np.zeros(len(order), dtype=np.int64)
    for low in range(1, len(order), 200_000):
        part = order[low - 1:low + 200_000]
        same = view[part[1:]] == view[part[:-1]]
        result[low:low + 200_000] = np.where(same.all(axis=1), depth, same.argmin(axis=1))
    return result


def _sort_blocks(frame: pd.DataFrame) -> pd.DataFrame:
    """Windows of one range of anchors that an earlier document holds: ``doc_id, start``."""
    lengths = frame["bytes"].map(len).to_numpy()
    data = np.frombuffer(b"\xff".join(frame["bytes"]) + b"\xff", dtype=np.uint8)
    begins = np.cumsum(lengths + 1) - lengths - 1
    window = np.zeros(len(data), dtype=bool)
    window[spread(begins, lengths - LENGTH + 1)] = True
    order = suffix_array(data)
    order = order[window[order]]
    owner = np.searchsorted(begins, order, side="right") - 1
    doc = frame["doc_id"].to_numpy()[owner]
    new = common_prefixes(data, order) < LENGTH
    held = doc > np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
    return pd.DataFrame({"doc_id": doc[held], "start": (frame["start"].to_numpy()[owner] + order - begins[owner])[held]})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, held, starts in zip(*(batch.column(c) for c in ("doc_id", "text", "held", "starts"))):
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            steps = np.zeros(len(data) + 1, dtype=np.int64)
            spans = np.frombuffer(held.as_py() or b"", dtype="<i8").reshape(-1, 2)
            single = np.asarray(starts.values, dtype=np.int64) if starts.is_valid else np.zeros(0, dtype=np.int64)
            np.add.at(steps, np.concatenate([spans[:, 0], single]), 1)
            np.add.at(steps, np.concatenate([spans[:, 1], single + LENGTH]), -1)
            gone = np.cumsum(steps[:-1]) > 0
            rows.append({"doc_id": doc_id.as_py(), "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                         "kept_sha256": hashlib.sha256(data[~gone].tobytes()).hexdigest()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


def _compare_runs(runs: DataFrame, space: Workspace) -> tuple[DataFrame, DataFrame]:
    """Windows of runs that an earlier document holds, ``doc_id, starts``, and runs that are left for the suffix arrays."""
    firsts = runs.groupBy("content").agg(F.min("doc_id").alias("first"))
    runs = space.save(runs.join(firsts, "content"), "runs")
    whole = runs.where("doc_id > first").selectExpr("doc_id", f"flatten(transform(starts, s -> sequence(s, s + length(bytes) - {LENGTH}))) AS starts")
    own = runs.where("doc_id = first")
    grams = own.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.count("*") > MANY_RUNS).alias("many")).where("low < high")
    own = space.save(own.join(grams.select("anchor", "many"), "anchor"), "open-runs")
    windows = own.where("many").select("doc_id", "starts", "bytes", F.explode(F.expr(f"sequence(0, length(bytes) - {LENGTH})")).alias("place")).selectExpr(
        "doc_id", f"xxhash64(substring(bytes, place + 1, {LENGTH})) AS hash", "transform(starts, s -> s + place) AS starts")
    firsts = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    hashed = windows.join(firsts, "hash").where("doc_id > first").select("doc_id", "starts")
    return whole.unionByName(hashed), own.where("not many")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that an earlier one holds.

    Takes ``doc_id`` (unique) and ``text``. A byte goes if a 50-byte string that
    covers it also starts in a document with a smaller ``doc_id``; strings are
    judged on the input. Returns ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256``: bytes of the text, bytes removed, unbroken runs removed, and the
    digest of what is left. Null texts are empty; texts under 50 bytes stay whole.
    """
    spark = docs.sparkSession
    space = Workspace(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sent = texts.mapInArrow(_send_blocks(buckets), "bucket int, docs binary, blocks binary")
    told = sent.groupBy("bucket").applyInPandas(_compare_blocks(buckets), "doc_id long, block long, state int")
    known = told.groupBy("doc_id").agg(F.collect_list(F.struct("block", "state")).alias("known"))
    cut = space.save(texts.join(known, "doc_id").mapInArrow(_cut_out, CUT_SQL), "blocks")

    blocks = cut.select("doc_id", F.explode("blocks").alias("b")).select("doc_id", "b.*")
    hashed, runs = _compare_runs(blocks.where("content IS NOT NULL"), space)
    blocks = blocks.where("content IS NULL").drop("content").unionByName(runs.select("doc_id", "anchor", "starts", "bytes"))
    blocks = blocks.select("doc_id", "anchor", F.explode("starts").alias("start"), "bytes")
    sorted_ = blocks.groupBy(F.pmod("anchor", F.lit(buckets * 4)).alias("range")).applyInPandas(
        lambda frame: _sort_blocks(frame.drop(columns="range", errors="ignore")), "doc_id long, start long")
    starts = sorted_.select("doc_id", F.array("start").alias("starts")).unionByName(hashed).groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    spans = cut.select("doc_id", "held").join(starts, "doc_id", "left")
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
