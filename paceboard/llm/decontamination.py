"""Find benchmark items, also reworded ones, inside a corpus.

Documents are read in overlapping passages of 64 words. A randomised singular
value decomposition of the passages' TF-IDF matrix gives a latent space in which
passages and items are compared by cosine. Candidates are confirmed on the words
themselves: by their longest common subsequence with the item, and by the item's
rarest words, which carry its answer.

Three passes read the texts where they lie: document frequencies, the
decomposition, and the search. Only sums over the benchmark's own vocabulary leave
the tasks, so no text is shuffled. The benchmark is a fixed set of queries; its
vocabulary and vectors go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.llm.batches import pieces

STEP = 32  # words between the starts of passages; a passage is two steps long
PIECE_BYTES = 1_000_000
DIMENSIONS = 64
COMMON = 0.004  # share of steps that hold a word from which it counts as common
LEAST_TERMS = 8
COSINE = 0.3
REACH = 0.4  # how much of an item's own vector a passage must cover
COMMON_SUBSEQUENCE = 0.6
ANSWER_SHARE = 0.25
ANSWER_FOUND = 0.5
MOST_ITEM_WORDS = 1_000_000  # of the whole benchmark


@dataclass(frozen=True)
class Part:
    """Up to 64 words of an item."""

    item_id: int
    words: list[int]


def plain(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), ".,;:!?\"'()[]{}<>«»“”„¿¡…")


def _coded(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the vocabulary or -1, and where each text's words end."""
    lists = pc.ascii_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    places = np.asarray(pc.fill_null(pc.index_in(plain(coded.dictionary), value_set=vocabulary), -1))
    return places[np.asarray(coded.indices)], np.cumsum(np.asarray(pc.list_value_length(lists), dtype=np.int64))


def read_items(benchmark: DataFrame) -> tuple[pa.Array, list[Part]]:
    """The benchmark's vocabulary, and its items in parts."""
    rows = [(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").dropDuplicates().where("text is not null").collect()]
    texts = pa.array([text for _, text in rows], pa.string())
    lists = pc.ascii_split_whitespace(pc.utf8_trim_whitespace(texts))
    vocabulary = plain(lists.flatten()).unique()
    vocabulary = vocabulary.filter(pc.not_equal(vocabulary, ""))  # from empty texts and lone punctuation
    codes, ends = _coded(texts, vocabulary)
    if len(codes) > MOST_ITEM_WORDS:
        raise ValueError(f"the benchmark has {len(codes)} words; search it in parts of at most {MOST_ITEM_WORDS}")
    parts, start = [], 0
    for (item_id, _), end in zip(rows, ends):
        words = codes[start:end][codes[start:end] >= 0].tolist()
        count = -(-len(words) // (2 * STEP))
        size = -(-len(words) // count) if count else 1
        parts += [Part(item_id, words[i:i + size]) for i in range(0, len(words), size)]
        start = end
    return vocabulary, parts


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _steps(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step that holds each word, numbered over all texts, and the first step of each text."""
    lengths = np.diff(ends, prepend=0)
    firsts = np.cumsum((lengths + STEP - 1) // STEP + 1) - ((lengths + STEP - 1) // STEP + 1)
    within = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
    return np.repeat(firsts, lengths) + within // STEP, firsts


def _passages(codes: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The TF-IDF matrix of a piece: row, word and weight of each entry, and the passage of each row.

    Passage k holds the steps k and k + 1 of its text. Passages without weight have no row.
    """
    step, firsts = _steps(codes, ends)
    own = (codes >= 0) & (weights[codes] > 0)
    step, codes = step[own], codes[own].astype(np.int64)
    later = step > firsts[np.searchsorted(firsts, step, side="right") - 1]
    keys = np.concatenate([step, step[later] - 1]) * len(weights) + np.concatenate([codes, codes[later]])
    keys, times = np.unique(keys, return_counts=True)
    passage, word = keys // len(weights), keys % len(weights)
    new = np.diff(passage, prepend=-1) != 0
    return np.cumsum(new) - 1, word, (1 + np.log(times)) * weights[word], passage[new]


def _product(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, dense: np.ndarray, count: int) -> np.ndarray:
    """A sparse matrix of ``count`` rows times a dense one, a column at a time."""
    result = np.empty((count, dense.shape[1]), dtype=np.float32)
    for i, column in enumerate(np.ascontiguousarray(dense.T)):
        result[:, i] = np.bincount(rows, column[columns] * values, count)
    return result


def word_weights(docs: DataFrame, vocabulary: pa.Array, parts: list[Part]) -> np.ndarray:
    """Inverse document frequencies over all documents; common words weigh nothing.

    Each part of an item keeps at least its ``LEAST_TERMS`` rarest words.
    """
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=np.int64)
        for piece in pieces(batches, "text", PIECE_BYTES):
            codes, ends = _coded(piece.column("text"), vocabulary)
            step, _ = _steps(codes, ends)
            total[:size] += np.bincount(_distinct((step * size + codes)[codes >= 0]) % size, minlength=size)
            total[size] += np.count_nonzero(np.diff(step, prepend=-1))
        yield pa.record_batch({"word": pa.array(np.arange(size + 1)), "n": pa.array(total)})

    found = {r["word"]: r["n"] for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    frequency = np.array([found.get(i, 0) for i in range(size)], dtype=np.float64)
    steps = max(found.get(size, 0), 1)
    keep = frequency <= COMMON * steps
    for part in parts:
        distinct = np.unique(part.words)
        keep[distinct[np.argsort(frequency[distinct], kind="stable")[:LEAST_TERMS]]] = True
    return np.where(keep, np.log((steps + 1) / (frequency + 0.5)), 0.0)


def latent_space(docs: DataFrame, vocabulary: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of all passages' TF-IDF matrix, one row per word.

    Tasks multiply their rows with a random matrix and back; the sums over all
    tasks span the space.
    """
    size = len(vocabulary)
    k = min(DIMENSIONS, size)
    start = np.random.Generator(np.random.PCG64(11)).standard_normal((size, k)).astype(np.float32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, k))
        for piece in pieces(batches, "text", PIECE_BYTES):
            row, word, value, passages = _passages(*_coded(piece.column("text"), vocabulary), weights)
            if len(passages):
                value = value / np.sqrt(np.bincount(row, value ** 2))[row]
                total += _product(word, row, value, _product(row, word, value, start, len(passages)), size)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch({"word": pa.array(used), "row": pa.array(list(total[used]), pa.list_(pa.float64()))})

    sums = docs.select("text").mapInArrow(project, "word long, row array<double>").groupBy("word").agg(*[F.sum(F.col("row")[i]).alias(f"c{i}") for i in range(k)])
    matrix = np.zeros((size, k))
    for row in sums.collect():
        matrix[row["word"]] = row[1:]
    return np.linalg.qr(matrix)[0].astype(np.float32)


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def best_match(part: Part, answer: set[int], text: list[int]) -> float:
    """The largest share of the item's words found in order within a span of one and a half times its length."""
    n, best = len(part.words), 0
    for start in range(0, max(1, len(text) - n + 1), max(1, n // 4)):
        span = text[start:start + n + max(2, n // 2)]
        if len(answer & set(span)) >= ANSWER_FOUND * len(answer):
            best = max(best, common_subsequence(part.words, span))
    return best / n


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, cosine, shared``.

    Takes ``doc_id, text`` and ``item_id, text``. ``shared`` is the share of the
    item's words found in order, at least 0.6; ``cosine`` is the best latent
    similarity. Each document and item appears once. Null and empty texts match
    nothing; repeated items count once; an empty benchmark gives an empty result.
    """
    vocabulary, parts = read_items(benchmark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, cosine double, shared double"
    if not parts:
        return docs.sparkSession.createDataFrame([], schema)
    weights = word_weights(docs, vocabulary, parts)
    space = latent_space(docs, vocabulary, weights)
    vectors = np.zeros((len(parts), space.shape[1]), dtype=np.float32)
    for i, part in enumerate(parts):
        distinct, times = np.unique(part.words, return_counts=True)
        vectors[i] = ((1 + np.log(times)) * weights[distinct]) @ space[distinct]
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
    vectors /= lengths[:, None]
    answers = []
    for part in parts:
        distinct = np.unique(part.words)
        rare = distinct[np.argsort(-weights[distinct], kind="stable")]
        answers.append({int(w) for w in rare[:max(1, int(len(rare) * ANSWER_SHARE))]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            codes, ends = _coded(piece.column("text"), vocabulary)
            row, word, value, rows = _passages(codes, ends, weights)
            firsts = _steps(codes, ends)[1]
            found: dict[tuple[int, int], tuple[float, float]] = {}
            if len(rows):
                sums = _product(row, word, value, space, len(rows))
                sizes = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
                owners = np.searchsorted(firsts, rows, side="right") - 1
                for low in range(0, len(rows), 10_000):
                    along = sums[low:low + 10_000] @ vectors.T
                    cosines = along / sizes[low:low + 10_000]
                    for i, j in zip(*np.nonzero((cosines >= COSINE) & (along >= REACH * lengths))):
                        text, start = int(owners[low + i]), int(rows[low + i])
                        begin = int(ends[text - 1]) if text else 0
                        at = begin + (start - int(firsts[text])) * STEP
                        region = codes[max(begin, at - STEP):min(int(ends[text]), at + 3 * STEP)].tolist()
                        if len(answers[j].intersection(region)) < ANSWER_FOUND * len(answers[j]):
                            continue
                        shared = best_match(parts[j], answers[j], region)
                        if shared >= COMMON_SUBSEQUENCE:
                            key = (text, parts[j].item_id)
                            found[key] = max(found.get(key, (0.0, 0.0)), (shared, float(cosines[i, j])))
            ids = piece.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pylist([{"doc_id": ids[t], "item_id": item, "cosine": c, "shared": s} for (t, item), (s, c) in found.items()], schema=pa.schema(
                [("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()), ("shared", pa.float64())]))

    return texts.mapInArrow(search, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")
