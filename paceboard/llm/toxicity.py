"""Toxicity scores from boosted trees over a few dense features of a text.

The lexicon is learned from labelled documents: whole words and word beginnings
that toxic texts hold far more often than clean ones. Features are densities of
lexicon words, how close they stand to words that address the reader, capitals,
punctuation and disguised spellings. Isotonic regression turns the trees' sum
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceboard.llm.batches import pieces
from paceboard.llm.storage import Workspace
from paceboard.llm.text_hash import mix, word_hashes

FIT_DOCUMENTS = 10_000  # labelled documents that the model is fitted on, at most
FOLDS = 3
LEXICON_TERMS = 1000
LEAST_EVIDENCE = 12.0
LEAST_ODDS = 20.0
BEGINNINGS = (4, 5, 6)
REJECT = 0.7
NEAR = 5
PIECE_BYTES = 1_000_000
SECOND_PERSON = ["you", "your", "yours", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "tu", "toi", "te", "ton", "vous", "votre", "tú", "ti", "usted", "ustedes"]
DISGUISE = str.maketrans("013457@$!", "oieastasi", "*._-")
FEATURES = ("hits per word", "hits", "strongest hit", "hits near the reader", "capital letters", "words in capitals", "exclamation", "punctuation", "disguised words", "stretched words")


@dataclass(frozen=True)
class Lexicon:
    words: dict[str, float]  # whole words as "=word", beginnings as "^begin"


def plain_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words in lower case without outer punctuation and disguise, and which were disguised."""
    bare = pc.utf8_trim(pc.utf8_lower(words), ".,;:!?\"'()[]{}<>«»“”„¡¿…-*_")
    odd = np.asarray(pc.match_substring_regex(bare, r"^\p{L}+[0-9@$!*._-]+\p{L}+[\p{L}0-9@$!*._-]*$"))
    if odd.any():
        values = bare.to_pylist()
        for i in np.flatnonzero(odd):
            values[i] = values[i].translate(DISGUISE)
        bare = pa.array(values, pa.string())
    return bare, odd


def _terms(bare: pa.Array) -> list[pa.Array]:
    """Each word as a whole and its beginnings; null where the word is too short."""
    found = [pc.if_else(pc.greater(pc.utf8_length(bare), 1), pc.binary_join_element_wise("=", bare, ""), None)]
    for n in BEGINNINGS:
        found.append(pc.if_else(pc.greater(pc.utf8_length(bare), n), pc.binary_join_element_wise("^", pc.utf8_slice_codeunits(bare, 0, n), ""), None))
    return found


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    lists = pc.ascii_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(texts, "")))
    return lists.flatten().dictionary_encode(), np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(lists)))


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` per text; a text without words has zeros."""
    n = len(texts)
    coded, owner = _split(texts)
    distinct, at = coded.dictionary, np.asarray(coded.indices)
    bare, disguised = plain_words(distinct)
    keys, values = pa.array(list(lexicon.words), pa.string()), np.array([0.0, *lexicon.words.values()])
    weight = np.zeros(len(distinct))
    for terms in _terms(bare):
        weight = np.maximum(weight, values[np.asarray(pc.fill_null(pc.add(pc.index_in(terms, value_set=keys, skip_nulls=True), 1), 0))])
    count = lambda pattern: np.asarray(pc.count_substring_regex(distinct, pattern=pattern), dtype=np.float64)
    letters, capitals = count(r"\p{L}"), count(r"\p{Lu}")
    per_word = {
        "capitals": capitals, "letters": letters, "loud": (capitals == letters) & (letters > 2), "shout": count("[!?]"), "marks": count(r"[^\p{L}\p{N}]"),
        "disguised": disguised, "stretched": np.asarray(pc.match_substring_regex(distinct, "aaa|eee|iii|ooo|uuu|!!!|[?][?][?]")),
    }
    total = {k: np.bincount(owner, v.astype(np.float64)[at], n) for k, v in per_word.items()}
    words = np.maximum(np.bincount(owner, minlength=n), 1)
    hits = np.flatnonzero(weight[at] > 0)
    reader = np.concatenate([[0], np.cumsum(np.asarray(pc.is_in(bare, value_set=pa.array(SECOND_PERSON)))[at])])
    ends = np.cumsum(np.bincount(owner, minlength=n))
    own = owner[hits]
    near = reader[np.minimum(hits + NEAR + 1, ends[own])] > reader[np.maximum(hits - NEAR, ends[own] - np.bincount(owner, minlength=n)[own])]
    found, strongest = np.bincount(own, minlength=n), np.zeros(n)
    np.maximum.at(strongest, own, weight[at[hits]])
    return np.stack([
        found / words, np.log1p(found), strongest, np.bincount(own, near, n) / np.maximum(found, 1), total["capitals"] / np.maximum(total["letters"], 1), total["loud"] / words,
        total["shout"] / words, total["marks"] / words, total["disguised"] / words, total["stretched"] / words,
    ], axis=1)


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each document, and a hash that near copies mostly share."""
    for piece in pieces(batches, "text", PIECE_BYTES):
        texts = piece.column("text")
        hashes, holder = word_hashes(texts)
        lowest = np.full(piece.num_rows, np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(lowest, holder, mix(hashes))
        coded, owner = _split(texts)
        bare, _ = plain_words(coded.dictionary)
        terms = pa.concat_arrays(_terms(bare)).to_pylist()
        size, ends = len(bare), np.cumsum(np.bincount(owner, minlength=piece.num_rows))
        codes, start, lists = np.asarray(coded.indices), 0, []
        for end in ends:
            own = np.unique(codes[start:end])
            lists.append(list({terms[i + k * size] for i in own for k in range(1 + len(BEGINNINGS))} - {None}))
            start = end
        yield pa.record_batch({"fold": piece.column("fold"), "toxic": piece.column("toxic"), "alike": pa.array(lowest.view(np.int64)), "terms": pa.array(lists, pa.list_(pa.string()))})


def learn_lexicons(labelled: DataFrame) -> list[Lexicon]:
    """The lexicon of all labelled documents, then one per fold that leaves the fold out.

    Near copies count once. A term needs a likelihood ratio that chance seldom
    gives, and the strongest ``LEXICON_TERMS`` stay.
    """
    terms = labelled.select("text", "fold", "toxic").mapInArrow(_document_terms, "fold int, toxic int, alike long, terms array<string>").dropDuplicates(["alike"]).persist()
    sizes = {(r["fold"], r["toxic"]): r["n"] for r in terms.groupBy("fold", "toxic").agg(F.count("*").alias("n")).collect()}
    counts = terms.select("fold", "toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        *[F.count_if((F.col("fold") == f) & (F.col("toxic") == t)).alias(f"n{f}{t}") for f in range(FOLDS) for t in (0, 1)])
    counts = counts.where(" + ".join(f"n{f}1" for f in range(FOLDS)) + " >= 3").persist()
    lexicons = []
    for left_out in (None, *range(FOLDS)):
        used = [f for f in range(FOLDS) if f != left_out]
        toxic, clean = (sum((F.col(f"n{f}{t}") for f in used), F.lit(0)).cast("double") for t in (1, 0))
        all_toxic, all_clean = (float(max(1, sum(sizes.get((f, t), 0) for f in used))) for t in (1, 0))
        share = all_toxic / (all_toxic + all_clean)
        part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
        evidence = 2 * (part(toxic, (toxic + clean) * share) + part(clean, (toxic + clean) * (1 - share)))
        odds = ((toxic + 0.5) / (all_toxic + 1)) / ((clean + 0.5) / (all_clean + 1))
        rows = counts.select("term", evidence.alias("evidence"), odds.alias("odds")).where(
            (F.col("evidence") >= LEAST_EVIDENCE) & (F.col("odds") >= LEAST_ODDS)).orderBy(F.desc("evidence"), "term").limit(LEXICON_TERMS).collect()
        lexicons.append(Lexicon({r["term"]: float(np.log(r["odds"])) for r in rows}))
    counts.unpersist()
    terms.unpersist()
    return lexicons


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, by a checksum of the id; their labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def _with_features(rows: DataFrame, lexicons: list[Lexicon], keep: str) -> DataFrame:
    """Features of each row's text; ``fold`` says which lexicon reads it."""
    names = [c for c in rows.columns if c != "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            folds = np.asarray(piece.column("fold")) + 1
            result = np.zeros((piece.num_rows, len(FEATURES)))
            for fold in np.unique(folds):
                own = np.flatnonzero(folds == fold)
                result[own] = features(piece.column("text").take(pa.array(own)), lexicons[fold])
            yield pa.record_batch([*(piece.column(c) for c in names), pa.array(list(result), pa.list_(pa.float64()))], names=[*names, "features"])

    return rows.mapInArrow(read, f"{keep}, features array<double>").withColumn("features", array_to_vector("features"))


def _with_both_labels(rows: DataFrame, part: Column) -> DataFrame:
    """A part of the labelled rows, or all of them where it lacks one of the labels."""
    chosen = rows.where(part)
    return chosen if chosen.select("label").distinct().count() == 2 else rows


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    Takes documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).
    ``score`` is between 0 and 1; ``predicted`` is 1 from 0.7. Null and empty texts
    are scored as texts without words. Labels of held-out documents, null labels
    and labels of unknown documents are not used. The model is fitted on the
    ``FIT_DOCUMENTS`` labelled documents that come first in the order of a hash, or on all
    if there are fewer. A quarter of them calibrates the scores; with too few labels for
    that, all are used for both. Without both kinds of labels, every score is the share of
    toxic labels.
    """
    space = Workspace(docs.sparkSession)
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id", F.lit("fit"))
    chosen = known.orderBy(order, "doc_id").limit(FIT_DOCUMENTS).withColumn("fold", F.pmod(order, F.lit(FOLDS)).cast("int"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # At most FIT_DOCUMENTS short rows, so the texts need no shuffle.
    labelled = space.save(texts.join(F.broadcast(chosen), "doc_id"), "labelled")
    kinds = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    result = [F.col("doc_id"), held_out().alias("held_out")]
    if len(kinds) < 2:
        return texts.select(*result, F.lit(float(kinds.get(1, 0) > 0)).alias("score")).withColumn("predicted", (F.col("score") >= REJECT).cast("int"))

    lexicons = learn_lexicons(labelled)
    rows = space.save(_with_features(labelled.select("doc_id", "toxic", "fold", "text"), lexicons, "doc_id long, toxic int, fold int"), "labelled-features")
    rows = rows.withColumn("label", F.col("toxic").cast("double")).withColumn("tuning", F.pmod(F.xxhash64("doc_id", F.lit("tune")), F.lit(4)) == 0)
    trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3, seed=1, featuresCol="features", labelCol="label", maxBins=32).fit(_with_both_labels(rows, ~F.col("tuning")).coalesce(2))
    margin = vector_to_array("rawPrediction")[1]
    scored = trees.transform(rows).select("label", "tuning", margin.alias("margin"))
    curve = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(_with_both_labels(scored, F.col("tuning")).coalesce(1))
    everything = _with_features(texts.select("doc_id", "text", F.lit(-1).alias("fold")), lexicons, "doc_id long, fold int")
    scored = curve.transform(trees.transform(everything).select("doc_id", margin.alias("margin")))
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scored.select(*result, score.alias("score"), (score >= REJECT).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, all columns kept."""
    rejected = score_toxicity(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("rejected_id"))
    return docs.join(rejected, docs["doc_id"] == rejected["rejected_id"], "left_anti")
