"""Token counts with a cache that outlives single runs.

A text's count depends only on its content and on the tokenizer.  The cache therefore maps the
SHA-256 digest of the content, under a digest of the tokenizer file, to a count.  A run joins
the documents' digests to the cache, encodes one copy of each content that is missing, appends
those counts, and joins again.  Copies cost no encoding, and a second run over a corpus that
grew encodes only what is new.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.tokens import in_chunks, share_tokenizer, worker_encoder
from careerlens.workspace import path_exists, write_once

_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """Counts by content digest for one tokenizer file, as Parquet files below ``folder``.

    Each run appends one folder by rename, so a stopped run leaves nothing half written.  Runs
    that append at the same time must use caches of their own.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_file: str):
        with open(tokenizer_file, "rb") as file:
            version = hashlib.sha256(file.read()).hexdigest()[:32]
        self.spark, self.tokenizer_file = spark, tokenizer_file
        self.path = f"{folder.rstrip('/')}/tokenizer-{version}"

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)

    def append(self, counts: DataFrame, name: str) -> None:
        # A name may come again with new contents, so each folder has an id of its own.
        write_once(counts.select("digest", "n_tokens"), f"{self.path}/{name}-{uuid.uuid4().hex}")


def count_tokens(docs: DataFrame, cache: TokenCountCache, run: str) -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens), one for each row of ``docs`` (doc_id, text).

    A null text counts as empty: 0 bytes and 0 tokens.  Repeated rows and null ids stay as they
    are.  Other columns are ignored.  ``run`` names what this call appends to the cache; a name may
    be used again.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    # One copy of each unknown content: only digests and ids are grouped, and texts then move
    # once, by digest and id, so that the copies of a common text spread over all tasks.
    missing = (keyed.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
               .join(cache.read(), "digest", "left_anti").withColumnRenamed("digest", "missing_digest"))
    chosen = keyed.join(missing.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("first_id"))
                        & (F.col("digest") == F.col("missing_digest"))).select("digest", "text")
    shared = share_tokenizer(spark, cache.tokenizer_file)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in batches:
            for part in in_chunks(batch, "text"):
                _, starts = encoder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(np.diff(starts))],
                                                 ["digest", "n_tokens"])

    cache.append(chosen.mapInArrow(counted, _SCHEMA).dropDuplicates(["digest"]), run)
    sizes = keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(cache.read(), "digest").select("doc_id", "n_bytes", "n_tokens")
