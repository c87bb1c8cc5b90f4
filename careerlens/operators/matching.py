"""Candidate selection, the shared posting pool, and the text embeddings used for matching.

Word overlap is found between distinct texts, not rows.  Texts meet at every word they share, but a
pair is kept at the first of these words only, so pairs need no grouping.  Texts bring along the ids of their
rows, so pairs of rows come out of the same join; counting them needs only the number of rows for each set
of words.  These joins are split also for a common word such as ``Engineer``, or a title that a third of the
postings have.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.functions.text import hashed_bag_of_words, skills_text, split_words
from careerlens.operators.joins import materialize, salted_join
from careerlens.sources.tables import POSTING_FIELDS

# Turns a text column into a column of vectors, all of one length.
Encoder = Callable[[Column], Column]

QUALIFYING_SCORE = 0.85
# Texts meet in this many shares for each word; rows of one text are dealt over them if they are more.
SHARES, FREQUENT_ROWS = 32, 1000
DEFAULT_POSITION = "Unknown Position"


def qualified_resumes(resumes: DataFrame, threshold: float = QUALIFYING_SCORE) -> DataFrame:
    """Résumés whose ``matched_score`` is strictly above ``threshold``; null fails."""
    return resumes.filter(F.col("matched_score") > F.lit(float(threshold)))


def _distinct_texts(df: DataFrame, text: str, alias: str) -> DataFrame:
    """``(alias, words)`` of every distinct text, with its distinct words.

    Words come from splitting at single spaces, case-sensitive, empty words included.
    """
    texts = df.select(F.col(text).alias(alias)).filter(F.col(alias).isNotNull()).distinct()
    return texts.select(alias, F.array_distinct(split_words(F.col(alias))).alias("words"))


def _sharing_a_word(left: DataFrame, right: DataFrame, spread_by: Column) -> DataFrame:
    """Each row of ``left`` with each row of ``right`` once if their ``words`` meet, and ``shared_words``."""
    left = left.withColumn("word", F.explode("words"))
    right = right.withColumnRenamed("words", "other_words").withColumn("word", F.explode("other_words"))
    return _at_first_shared_word(salted_join(left, right, "word", spread_by))


def _at_first_shared_word(met: DataFrame) -> DataFrame:
    met = met.withColumn("shared_words", F.array_sort(F.array_intersect("words", "other_words")))
    return met.filter(F.col("word") == F.col("shared_words")[0]).drop("word", "words", "other_words")


def overlapping_texts(postings: DataFrame, qualified: DataFrame) -> DataFrame:
    """``(title, position, shared_words)`` for every distinct title and position sharing a word."""
    return _sharing_a_word(_distinct_texts(postings, "title", "title"),
                           _distinct_texts(qualified, "job_position_name", "position"), F.col("title"))


def title_overlap_pairs(postings: DataFrame, qualified: DataFrame) -> DataFrame:
    """``(id, resume_id, shared_words)`` for each posting and résumé whose texts share a word."""
    share = F.pmod(F.xxhash64("title"), F.lit(SHARES))
    titled = postings.select("id", "title").filter(F.col("title").isNotNull())
    frequent = titled.groupBy("title").count().filter(F.col("count") > FREQUENT_ROWS).select(
        "title", F.lit(True).alias("frequent"))
    titles = titled.join(frequent, "title", "left").groupBy(
        "title", F.when(F.col("frequent"), F.pmod(F.xxhash64("id"), F.lit(SHARES))).otherwise(share).alias("share")
    ).agg(F.collect_list(F.struct("id")).alias("postings"))
    positions = qualified.filter(F.col("job_position_name").isNotNull()).groupBy("job_position_name").agg(
        F.collect_list(F.struct("resume_id")).alias("resumes"))
    left = titles.select("share", "postings", F.array_distinct(split_words(F.col("title"))).alias("words")).withColumn(
        "word", F.explode("words"))
    right = positions.select(
        "resumes", F.array_distinct(split_words(F.col("job_position_name"))).alias("other_words")).withColumn(
        "word", F.explode("other_words")).withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    # Pairs leave this join as they are returned, so none is ever shuffled.
    met = _at_first_shared_word(left.join(right, ["word", "share"]))
    return met.select("resumes", "shared_words", F.explode("postings").alias("posting")).select(
        "posting.id", "shared_words", F.explode("resumes").alias("resume")).select(
        "id", "resume.resume_id", "shared_words")


def _word_sets(texts: DataFrame, n: str) -> DataFrame:
    """``(words, n)``: the number of rows for each set of words."""
    return texts.groupBy(F.array_sort("words").alias("words")).agg(F.sum(n).alias(n))


def overlap_pair_count(postings: DataFrame, qualified: DataFrame) -> DataFrame:
    """One-row ``count`` of (posting, résumé) pairs sharing a word, without building the pairs.

    Titles count by those of their words that occur in any position: titles that differ in a place
    name or a number alone are one set.  Sets that meet are counted where they meet.
    """
    rows = F.count(F.lit(1))
    positions = _word_sets(
        qualified.groupBy("job_position_name").agg(rows.alias("n_resumes")).filter("job_position_name is not null")
        .select(F.array_distinct(split_words(F.col("job_position_name"))).alias("words"), "n_resumes"), "n_resumes")
    positions = materialize(positions, "position-words")
    words = postings.groupBy("title").agg(rows.alias("n_postings")).select(
        "title", "n_postings", F.explode(split_words(F.col("title"))).alias("word"))
    known = words.join(positions.select(F.explode("words").alias("word")).distinct(), "word", "left_semi")
    titles = materialize(_word_sets(known.groupBy("title").agg(
        F.max("n_postings").alias("n_postings"), F.collect_set("word").alias("words")), "n_postings"), "title-words")
    met = _sharing_a_word(titles, positions, F.col("words"))
    return met.agg(F.coalesce(F.sum(F.col("n_postings") * F.col("n_resumes")), F.lit(0)).cast("long")
                   .alias("overlapping_pairs"))


def pooled_titles(postings: DataFrame, qualified: DataFrame) -> DataFrame:
    """Distinct titles that share a word with at least one qualifying position."""
    title_words = _distinct_texts(postings, "title", "title").select("title", F.explode("words").alias("word"))
    position_words = qualified.select(
        F.explode(split_words(F.col("job_position_name"))).alias("word")).distinct()
    return title_words.join(position_words, "word", "left_semi").select("title").distinct()


def relevant_postings(postings: DataFrame, qualified: DataFrame) -> DataFrame:
    """The single posting pool: every row of ``postings`` whose title overlaps any position.

    Rows are kept whole, so a pool built from records with repeated ids keeps each record.
    """
    columns = postings.columns
    pooled = postings.join(pooled_titles(postings, qualified), "title", "left_semi")
    return pooled.select(*columns)


def fill_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace nulls in the named text columns by their defaults (other columns unchanged)."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                       for c in df.columns])


def prepare_candidates(qualified: DataFrame) -> DataFrame:
    """Candidate id, defaulted and lower-cased position, and the skills joined as one text."""
    return qualified.select(
        F.col("resume_id").alias("candidate_id"),
        F.lower(F.coalesce(F.col("job_position_name"), F.lit(DEFAULT_POSITION))).alias("job_position_name"),
        "career_objective",
        skills_text(F.col("skills")).alias("skills_text"),
        "responsibilities_1",
    )


def embed_postings(postings: DataFrame) -> DataFrame:
    """``(id, description_vec)`` with the default encoder."""
    return embed_texts(postings, "id", "description", "description_vec")


def embed_candidates(candidates: DataFrame, encoder: Encoder = hashed_bag_of_words) -> DataFrame:
    """Objective, skills-text and responsibilities vectors of each prepared candidate."""
    return candidates.select(
        "candidate_id",
        encoder(F.col("career_objective")).alias("objective_vec"),
        encoder(F.col("skills_text")).alias("skills_vec"),
        encoder(F.col("responsibilities_1")).alias("responsibilities_vec"),
    )


def embed_texts(df: DataFrame, key: str, text: str, out: str = "vec") -> DataFrame:
    """``(key, out)`` with the default encoder applied to ``text``."""
    return df.select(key, hashed_bag_of_words(F.col(text)).alias(out))


def distinct_postings(postings: DataFrame) -> DataFrame:
    """Distinct over all ten posting fields."""
    return postings.select(*POSTING_FIELDS).distinct()
