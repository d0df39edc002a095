"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, source_dir) and
returns a DataFrame. ``run`` writes each result as Parquet and reads it again as
the next step's documents, so a failure repeats one step.

``doc_id`` must be unique and not null; all other columns may be null, and further ones
are carried along. Null and empty texts are never toxic, duplicates or leaks; they carry no
words to a mix, so mixing leaves them out. Of equal documents, the one with the smallest
``doc_id`` stays. An empty table gives an empty result at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceboard.llm.decontamination import without_leaks
from paceboard.llm.jobs import STORE_END_ID, table, tokenizer_path
from paceboard.llm.mixing import mixed_documents
from paceboard.llm.near_duplicates import without_near_duplicates
from paceboard.llm.storage import Workspace
from paceboard.llm.toxicity import without_toxic
from paceboard.llm.wavelet import store_token_ids


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return without_toxic(docs, table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, source_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of the mixed corpus in searchable shards, listed by document."""
    return store_token_ids(docs, tokenizer_path(), STORE_END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last stage's stored result."""
    space = Workspace(spark)
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
