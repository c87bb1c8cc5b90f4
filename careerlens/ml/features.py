"""Skill vocabularies, multi-hot features and the repeatable train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.operators.joins import materialize

VOCAB_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("term_index", T.IntegerType()),
])


def _held_terms(resumes: DataFrame) -> DataFrame:
    return resumes.select("resume_id", F.posexplode("skills").alias("pos", "term")).filter(
        F.col("term").isNotNull()).select(F.lit("held").alias("kind"), "resume_id", "pos", "term")


def _required_terms(resumes: DataFrame) -> DataFrame:
    lines = F.split(F.col("skills_required"), "\n", -1)
    return resumes.select("resume_id", F.posexplode(lines).alias("pos", "term")).filter(
        F.col("term") != "").select(F.lit("required").alias("kind"), "resume_id", "pos", "term")


def skill_terms(resumes: DataFrame) -> DataFrame:
    """Every held skill element and every non-empty required-skill line, with its position."""
    return _held_terms(resumes).unionByName(_required_terms(resumes))


def skill_vocabulary(resumes: DataFrame) -> DataFrame:
    """``(kind, term, term_index)``: distinct terms per kind, indexed in first-seen order.

    Résumés are read in ``resume_id`` order and elements in position order.  First sightings
    come from a map-side-combined ``min`` per term.  They are sorted over all tasks and written with their
    place; a term's index is its place in its part after the terms of the parts before it.
    No task ever holds a whole vocabulary.
    """
    first = skill_terms(resumes).groupBy("kind", "term").agg(
        F.min(F.struct("resume_id", "pos")).alias("first"))
    # The upper bits of the place are the sorted part, the lower 33 bits count its rows.
    placed = materialize(first.orderBy("kind", "first").select(
        "kind", "term", F.monotonically_increasing_id().alias("place")), "sorted-terms")
    part = F.shiftright("place", 33).alias("part")
    # One row for each kind and part.
    parts = placed.groupBy("kind", part).agg(F.min("place").alias("low"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("kind", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("low")).alias("shift"))
    return placed.withColumn("part", part).join(starts, ["kind", "part"]).select(
        "kind", "term", (F.col("place") + F.col("shift")).cast("int").alias("term_index"))


def _indices(resumes: DataFrame, terms: DataFrame, vocab: DataFrame, kind: str) -> DataFrame:
    mine = terms.filter(F.col("kind") == kind).select("resume_id", "term")
    words = vocab.filter(F.col("kind") == kind).select("term", "term_index")
    hits = mine.join(words, "term")
    return hits.groupBy("resume_id").agg(F.array_sort(F.collect_set("term_index")).alias(f"{kind}_indices"))


def multi_hot_features(resumes: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(resume_id, held_indices, required_indices, label)`` over the two vocabularies.

    Indices are ascending and distinct; a résumé with no known term gets ``[]``.  The label
    is ``matched_score`` (nulls kept).
    """
    terms = skill_terms(resumes)
    held = _indices(resumes, terms, vocab, "held")
    required = _indices(resumes, terms, vocab, "required")
    empty = F.array().cast("array<int>")
    base = resumes.select("resume_id", F.col("matched_score").alias("label"))
    joined = base.join(held, "resume_id", "left").join(required, "resume_id", "left")
    return joined.select(
        "resume_id",
        F.coalesce("held_indices", empty).alias("held_indices"),
        F.coalesce("required_indices", empty).alias("required_indices"),
        "label",
    )


def vocabulary_sizes(vocab: DataFrame) -> tuple[int, int]:
    """Number of held and required terms (one small aggregate)."""
    sizes = {r["kind"]: r["n"] for r in vocab.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    return int(sizes.get("held", 0)), int(sizes.get("required", 0))


def split_train_test(labelled: DataFrame, seed: int = 0, test: float = 0.25, key: str = "resume_id") -> DataFrame:
    """Add ``split`` ('train' or 'test') from a hash of ``seed`` and ``key`` alone.

    Independent of partitioning, row order and reruns; about ``test`` of the rows are 'test'.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed).cast("long"), F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return labelled.withColumn("split", F.when(bucket < test, "test").otherwise("train"))
