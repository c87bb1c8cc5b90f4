"""String helpers and the default text encoder, all as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the default encoder's vectors and how many tokens of a text it reads.
ENCODER_DIM = 64
ENCODER_MAX_TOKENS = 128


def split_words(text: Column, sep: str = " ") -> Column:
    """Split at every single ``sep``, keeping the empty words that repeated separators make.

    Null text gives null.  ``sep`` is taken literally, not as a pattern.
    """
    return F.split(text, _quote(sep), -1)


def _quote(literal: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)


def is_blank(text: Column) -> Column:
    """Null, empty, or only Unicode white space (tabs and newlines included)."""
    return text.isNull() | text.rlike(r"(?U)^\s*$")


def skills_text(skills: Column) -> Column:
    """The skill elements joined by single spaces, null elements skipped; null gives ''."""
    return F.coalesce(F.concat_ws(" ", skills), F.lit(""))


def hashed_bag_of_words(text: Column, dim: int = ENCODER_DIM,
                        max_tokens: int = ENCODER_MAX_TOKENS) -> Column:
    """The default encoder: token counts in ``dim`` MD5 buckets, as ``array<float>``.

    The text is lower-cased and split at single spaces; empty tokens are dropped and the first
    ``max_tokens`` kept.  A token lands in bucket ``int(first 8 hex digits of md5(token)) %
    dim``.  Null or blank text gives ``dim`` zeros.  This is a lexical feature hash, evaluated
    entirely inside the JVM.
    """
    tokens = F.filter(F.split(F.lower(text), " ", -1), lambda t: t != F.lit(""))
    kept = F.slice(tokens, 1, max_tokens)
    buckets = F.transform(
        kept, lambda t: (F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long") % dim).cast("int")
    )
    # The bucket list is bound once to the lambda variable ``bs`` (Catalyst would otherwise
    # re-evaluate the hashing inside every per-bucket lambda), then counted bucket by bucket.
    counts = F.transform(F.array(buckets), lambda bs: F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda b: F.size(F.filter(bs, lambda x: x == b)).cast("float")))[0]
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return F.when(is_blank(text), zeros).otherwise(counts)
