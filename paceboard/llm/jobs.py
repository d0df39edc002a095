"""Corpus jobs over a folder of Parquet tables: each takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceboard.llm.decontamination import find_leaks
from paceboard.llm.embeddings import link_near_vectors
from paceboard.llm.html_wrappers import extract_articles
from paceboard.llm.mixing import mix_sources
from paceboard.llm.near_duplicates import group_near_duplicates
from paceboard.llm.secret_scan import FORMS, find_secrets, listed
from paceboard.llm.suffix_repeats import remove_repeats
from paceboard.llm.tokens import count_tokens
from paceboard.llm.toxicity import score_toxicity
from paceboard.llm.warc import capture_histories
from paceboard.llm.wavelet import store_token_ids

TOKENIZER = "word_bpe_49k.json"
COUNT_END_ID = 49407  # <|endoftext|> of that tokenizer; texts never encode to it
STORE_END_ID = 2


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens per document, counted by scanning the corpus's flat token files."""
    return count_tokens(table(spark, source_dir, "documents"), tokenizer_path(), COUNT_END_ID)


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier document holds."""
    return remove_repeats(table(spark, source_dir, "documents"))


def token_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's token ids as read back from the corpus's searchable shards."""
    return store_token_ids(table(spark, source_dir, "documents"), tokenizer_path(), STORE_END_ID)


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources by target weights takes from each document."""
    return mix_sources(table(spark, source_dir, "documents"))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near-duplicates."""
    return group_near_duplicates(table(spark, source_dir, "documents"))


def near_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return link_near_vectors(table(spark, source_dir, "embeddings"))


def articles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(table(spark, source_dir, "pages"))


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def capture_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged index of WARC archives that hold all pages."""
    return capture_histories(table(spark, source_dir, "pages"))


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return score_toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and random-looking strings, and how many of each known form."""
    found = find_secrets(table(spark, source_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMS]
    known = F.filter("spans", lambda s: s["kind"].isin(*FORMS))
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
