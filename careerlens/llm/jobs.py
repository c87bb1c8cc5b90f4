"""Jobs over the tables of a data folder, with production settings.

Each takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` whole, and returns a digest of
its operator's output with one row for each document, piece or match.  Reports at the end take a table
instead, for rows that a caller has prepared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm import (
    decontamination,
    hard_negatives,
    languages,
    near_duplicates,
    packing,
    periodic_runs,
    personal_data,
    phrase_automata,
    quality,
    suffix_arrays,
    token_counts,
    token_files,
    vector_search,
)
from careerlens.llm.tokens import tokenizer_path
from careerlens.sources.tables import read_table
from careerlens.workspace import new_run_dir

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
# Lower than one half, since a good text lost costs more than a poor one kept.
QUALITY_SCORE = 0.3
VECTOR_SCALE = 64
NEIGHBOURS = 20
QUERY_STEP = 20
NEGATIVE_SCALE = 256
ANCHOR_STEP = 50


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read back place, length and checksum of each."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"),
                                  tokenizer_path("word_bpe_49k.json"), folder, end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context of a short-context model."""
    cache = token_counts.TokenCountCache(spark, new_run_dir(spark, "token-counts"),
                                         tokenizer_path("byte_bpe_50k.json"))
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), cache, "documents")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer_path("byte_bpe_50k.json"), end_id=0,
                                  capacity=SEQUENCE_TOKENS).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the personal data of every document."""
    base = [kind.name for kind in personal_data.BASE_KINDS]
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents")).select("doc_id", "pii_spans")
    counts = [F.size(personal_data.of_kinds(F.col("pii_spans"), [kind])).cast("long").alias(f"n_{kind}")
              for kind in base]
    first = personal_data.of_kinds(F.col("pii_spans"), base)
    return found.select("doc_id", *counts, F.sha2(personal_data.describe_spans(first), 256).alias("base_sha256"),
                        personal_data.describe_spans(F.col("pii_spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality as the labelled ones mark it."""
    scores = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= QUALITY_SCORE).cast("int"))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the vectors with the largest inner products."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.scaled(F.col("embedding"), VECTOR_SCALE).alias("vector"))
    queries = vectors.filter(F.col("vec_id") % QUERY_STEP == 0)
    return vector_search.top_products(vectors, queries, NEIGHBOURS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of a group stays."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), 3, 85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier in the corpus."""
    left = suffix_arrays.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    left = phrase_automata.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of edited words."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every document as the texts of known language tell."""
    docs = read_table(spark, data_dir, "documents")
    held_out = languages.held_out(F.col("doc_id"))
    prototypes = languages.learn_prototypes(docs.filter(~held_out))
    return languages.identify_languages(docs, prototypes).withColumn("held_out", held_out)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs, the one that repeats most often, and what is left without repeats."""
    # Equal ratios of whole numbers give equal doubles, and others differ.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r.alias("run"))))["run"]
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))))
    return periodic_runs.collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def hard_negative_report(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth row of ``embeddings`` (vec_id, label, embedding)."""
    rows = embeddings.select("vec_id", "label", vector_search.scaled(F.col("embedding"), NEGATIVE_SCALE).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, rows.filter(F.col("vec_id") % ANCHOR_STEP == 0))
