"""Token ids of whole documents, flat token files, and token counts found by scanning them.

A flat token file holds nothing but little-endian ids: the ids of one document,
an end-of-document id, the next document's ids, and so on. It has no index, so
documents are found by searching for the end id.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceboard.llm.batches import pieces, spread
from paceboard.llm.storage import Workspace, open_store, scatter

PIECE_BYTES = 16_000_000
CACHED_WORDS = 1_000_000
WORD_END = "</w>"
# The tokenizer's own split pattern; it counts the parts of a word.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Words for which lower-casing and Unicode composition change no boundary.
PLAIN = "^[!-~À-ÖØ-öø-įıĲ-ž]*$"


class WordEncoder:
    """Encodes documents through their distinct words.

    The vocabulary marks word ends and drops white space, so a document's ids
    are the ids of its words in order. Each distinct word goes to the tokenizer
    once and stays in a bounded cache of this worker.
    """

    def __init__(self, path: str, special_as_text: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        vocab = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2") if max(vocab.values()) < 1 << 16 else np.dtype("<u4")
        self.ends = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocab.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.starts = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=self.dtype)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _one_by_one(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self._ids(words.to_pylist())
        return np.array([len(f) for f in found], dtype=np.int64), np.concatenate([*found, self.ids[:0]])

    def _together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words as one text and cut the ids at the word-end marks."""
        parts = np.asarray(pc.count_substring_regex(pc.utf8_lower(words), pattern=PARTS), dtype=np.int64)
        ids = self._ids([" ".join(words.to_pylist())])[0]
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) != parts.sum():
            return self._one_by_one(words)
        ends = np.concatenate([[0], stops])[np.cumsum(parts)]
        return np.diff(ends, prepend=0), ids

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Add distinct new words to the cache; return their places in it."""
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN), pc.match_substring(words, "<|"))
        counts, ids = [], []
        known = [self.words]
        for group, encode in ((words.filter(plain), self._together), (words.filter(pc.invert(plain)), self._one_by_one)):
            for at in range(0, len(group), 50_000):
                n, found = encode(group.slice(at, 50_000))
                counts.append(n)
                ids.append(found)
            known.append(group)
        order = np.argsort(~np.asarray(plain), kind="stable")
        places = np.empty(len(words), dtype=np.int64)
        places[order] = len(self.words) + np.arange(len(words))
        self.words = pa.concat_arrays(known)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts))])
        self.ids = np.concatenate([self.ids, *ids])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text (null: none)."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        per_text = np.asarray(pc.list_value_length(lists), dtype=np.int64)
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary
        if len(self.words) > CACHED_WORDS:
            self._forget()
        places = pc.index_in(distinct, value_set=self.words)
        missing = pc.is_null(places)
        places = np.array(pc.fill_null(places, 0), dtype=np.int64)
        if pc.any(missing).as_py():
            places[np.asarray(missing)] = self._learn(distinct.filter(missing))
        at = places[np.asarray(coded.indices)]
        lengths = np.diff(self.starts)[at]
        word_ends = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = word_ends[np.cumsum(per_text)]
        ids = np.empty(int(word_ends[-1]), dtype=self.dtype)
        for i in range(0, len(at), 1_000_000):
            part = slice(i, i + 1_000_000)
            ids[word_ends[i]:word_ends[min(i + 1_000_000, len(at))]] = self.ids[spread(self.starts[at[part]], lengths[part])]
        return ids, np.diff(text_ends, prepend=0)


@functools.lru_cache(maxsize=2)
def encoder(path: str, special_as_text: bool) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(path, special_as_text)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    """Append the end id to each document's ids."""
    return np.insert(ids, np.cumsum(counts), end_id)


def write_token_files(docs: DataFrame, space: Workspace, tokenizer: str, end_id: int) -> DataFrame:
    """Write all documents to flat token files; return each one's file and place in it.

    Takes ``doc_id`` and ``text``; a null text is an empty document. The end
    id's own text inside a document is encoded as ordinary text, so the end id
    marks ends only. Each task writes one file; the returned table names only
    the files of tasks that finished.
    """
    folder = space.folder("token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_store(folder)
        name = f"{uuid.uuid4().hex}.bin"
        out, done = None, 0
        try:
            for piece in pieces(batches, "text", PIECE_BYTES):
                out = out or fs.open_output_stream(f"{path}/{name}")
                ids, counts = encoder(tokenizer, True).encode(piece.column("text"))
                out.write(with_end(ids, counts, end_id).tobytes())
                rows = piece.num_rows
                yield pa.record_batch({"doc_id": piece.column("doc_id"), "file": pa.array([name] * rows),
                                       "place": pa.array(np.arange(done, done + rows))})
                done += rows
        finally:
            if out is not None:
                out.close()

    written = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(write, "doc_id long, file string, place long")
    return space.save(written, "token-file-documents").withColumn("folder", F.lit(folder))


def scan_token_files(files: DataFrame, end_id: int, id_bytes: int = 2, block_ids: int = 1 << 20) -> DataFrame:
    """Find the documents of flat token files: ``folder, file, place, start, n_tokens``.

    Takes one row per file (``folder``, ``file``). Blocks of a file are searched
    in parallel, each with one vectorised comparison. A running count and the
    last end id of the earlier blocks then stitch documents that cross blocks.
    ``start`` is the document's first id in its file; ``n_tokens`` leaves out the
    end id. Ids after a file's last end id belong to no finished document.
    """
    dtype = np.dtype(f"<u{id_bytes}")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                fs, path = open_store(row.folder)
                n = fs.get_file_info(f"{path}/{row.file}").size // id_bytes
                yield pd.DataFrame({"folder": row.folder, "file": row.file, "first": np.arange(0, n, block_ids)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = open_store(row["folder"])
                with fs.open_input_file(f"{path}/{row['file']}") as source:
                    source.seek(row["first"] * id_bytes)
                    ids = np.frombuffer(source.read(block_ids * id_bytes), dtype=dtype)
                ends = np.flatnonzero(ids == end_id) + row["first"]
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}], schema=pa.schema(
                    [("folder", pa.string()), ("file", pa.string()), ("first", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    blocks = scatter(files.select("folder", "file").mapInPandas(cut, "folder string, file string, first long"), "file", "first")
    found = blocks.mapInArrow(search, "folder string, file string, first long, ends array<long>")
    earlier = Window.partitionBy("folder", "file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "folder", "file", "ends",
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("last_end"),
    ).where(F.size("ends") > 0)
    previous = F.concat(F.array("last_end"), F.slice("ends", 1, F.size("ends") - 1))
    return stitched.select(
        "folder", "file", "before", F.posexplode(F.arrays_zip(F.col("ends").alias("stop"), previous.alias("previous"))).alias("i", "at"),
    ).select(
        "folder", "file", (F.col("before") + F.col("i")).alias("place"), (F.col("at.previous") + 1).alias("start"),
        (F.col("at.stop") - F.col("at.previous") - 1).alias("n_tokens"),
    )


def count_tokens(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Tokens of every document, counted in the flat token files that hold the corpus.

    Returns ``doc_id``, ``n_tokens`` (without the end id), and the ``file`` and
    ``start`` where the document's ids begin. Repeated ids give repeated rows; an
    empty or null text counts 0; an empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession)
    placed = write_token_files(docs, space, tokenizer, end_id)
    found = scan_token_files(placed.select("folder", "file").distinct(), end_id, encoder(tokenizer, True).dtype.itemsize)
    # Both sides grow with the corpus, so neither is broadcast.
    return placed.join(found.hint("merge"), ["folder", "file", "place"]).select("doc_id", "n_tokens", "file", "start")
