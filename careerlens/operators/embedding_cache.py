"""Text vectors that last between runs, so that each run encodes only texts it has not seen.

A cache folder holds one subfolder for each model, with a batch of rows (digest, vector) for each run
that met new texts.  Batches are committed by renaming and never changed.  A text is known by the
SHA-256 of its content, so a text that many rows share is encoded once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.operators.joins import materialize, salted_join
from careerlens.operators.matching import Encoder
from careerlens.workspace import path_exists, write_once


def model_digest(vectors: DataFrame) -> str:
    """A name for a model table's content that does not depend on the order of its rows."""
    row = F.sha2(F.to_json(F.struct(*[F.col(c) for c in sorted(vectors.columns)])), 256)
    # Sums of parts of the hashes count repeated rows and cannot overflow.
    halves = [F.sum(F.conv(F.substring(row, at, 12), 16, 10).cast("decimal(38,0)")) for at in (1, 13)]
    return vectors.agg(F.sha2(F.concat_ws("-", F.count(F.lit(1)), *halves), 256)).first()[0]


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


class EmbeddingCache:
    """The vectors of one model below ``folder``; ``model`` names its exact version."""

    def __init__(self, spark: SparkSession, folder: str, model: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/model-{model}"

    def batches(self) -> DataFrame | None:
        """All stored rows (digest, vector), or None before the first run."""
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.option("recursiveFileLookup", "true").parquet(self.path)

    def add(self, texts: DataFrame, encoder: Encoder) -> None:
        """Encode and store those values of the column ``text`` that no batch holds; null counts as ''."""
        known = self.batches()
        new = texts.groupBy(_digest(F.col("text")).alias("digest")).agg(
            F.first(F.coalesce("text", F.lit(""))).alias("text"))
        if known is not None:
            new = new.join(known.select("digest"), "digest", "left_anti")
        # Written before encoding, so that a lost encoding task does not search for new texts again.
        new = materialize(new, "new-texts")
        if known is None or not new.isEmpty():
            write_once(new.select("digest", encoder(F.col("text")).alias("vector")), f"{self.path}/{uuid.uuid4().hex}")

    def embed(self, df: DataFrame, columns: dict[str, str], encoder: Encoder, key: str) -> DataFrame:
        """``df`` with a vector column for each ``{output: text column}``.

        Rows of a text that very many of them share are dealt over tasks by ``key``.
        """
        texts = df.select(F.explode(F.array(*[F.col(text) for text in columns.values()])).alias("text"))
        self.add(texts, encoder)
        # Runs at the same time may have stored a text twice.
        vectors = self.batches().groupBy("digest").agg(F.first("vector").alias("vector"))
        for out, text in columns.items():
            df = salted_join(df.withColumn("digest", _digest(F.col(text))), vectors, "digest", F.col(key)) \
                .withColumnRenamed("vector", out).drop("digest")
        return df
