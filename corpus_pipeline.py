"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and all that the stage before it kept, and is written as
Parquet before the next one starts.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.decontamination import find_leaks
from careerlens.llm.jobs import QUALITY_SCORE, SEQUENCE_TOKENS
from careerlens.llm.near_duplicates import near_duplicate_groups
from careerlens.llm.packing import pack_documents
from careerlens.llm.personal_data import find_personal_data, redact
from careerlens.llm.quality import score_quality
from careerlens.llm.tokens import tokenizer_path
from careerlens.sources.tables import read_table
from careerlens.workspace import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 50256


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those with one of the ``ids`` (doc_id); documents without an id stay."""
    return docs.join(ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    scores = score_quality(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, scores.filter(F.col("score") < QUALITY_SCORE))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs, shingle_words=5, percent=80)
    return _without(docs, groups.filter(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; the number of characters follows the new text."""
    # The document travels as one column, so that none of its names can clash or be misread.
    found = find_personal_data(docs.select("text", F.struct("*").alias("doc")))
    clean = found.select("doc", redact(F.col("text"), F.col("pii_spans")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[changed.get(name, F.col("doc").getField(name)).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_documents(docs, tokenizer_path(TOKENIZER), END_OF_TEXT, SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
