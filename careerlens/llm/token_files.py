"""Token-id files: one compressed frame for each document, found through an offset index.

Documents are encoded, an end id is appended, and the ids are kept as little-endian unsigned
32-bit integers.  Each document is compressed on its own with a Zstandard dictionary that all
share, so that a short document can be read without its neighbours and still compresses well.

A corpus folder holds Parquet tables, which Spark can write to and read from any store:

``dictionary``  the dictionary bytes and their digest
``blocks``      blocks of documents in ascending order of id: the frames one after the other,
                with an index of ids, frame offsets and token counts, the number of ids that
                earlier blocks of the file hold, and the dictionary digest
``starts``      for each part file of ``blocks``, how many ids all earlier files hold
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.samples import hashed_sample
from careerlens.llm.tokens import in_chunks, share_tokenizer, worker_encoder

# The dictionary is fitted on this many documents of at most SAMPLE_IDS ids, for it serves short
# documents: at most 16 MB of ids, whatever the corpus.
SAMPLE_DOCS = 1_000
SAMPLE_IDS = 4_000
DICTIONARY_BYTES = 64_000
BLOCK_BYTES = 1 << 20
LEVEL = 3

_FRAMES = "doc_id long, n_tokens long, frame binary"
_BLOCKS = ("part int, first long, dictionary string, doc_ids array<long>, offsets array<long>, "
           "n_tokens array<long>, frames binary")


def _compressor(dictionary: bytes):
    import zstandard

    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=False)


def _decompressor(dictionary: bytes):
    import zstandard

    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _encoded(shared, end_id: int, dictionary: bytes | None):
    """A function for mapInArrow from (doc_id, text) to frames; plain id bytes without a dictionary."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        pack = _compressor(dictionary).compress if dictionary is not None else bytes
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for part in in_chunks(batch, "text"):
                ids, starts = encoder.encode(part.column("text"))
                raw = ids.astype("<u4", copy=False).tobytes()
                frames = [pack(raw[4 * a:4 * b] + end) for a, b in itertools.pairwise(starts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(starts) + 1), pa.array(frames, pa.binary())],
                    ["doc_id", "n_tokens", "frame"])

    return encoded


def train_dictionary(docs: DataFrame, shared, end_id: int) -> bytes:
    """A dictionary from the id arrays of ``SAMPLE_DOCS`` short documents, picked by hash of their id.

    Empty when there is too little to learn from; frames are then compressed without one.
    """
    import zstandard

    # No tokenizer here makes fewer than one id of sixteen bytes of ordinary text.
    short = docs.filter(F.octet_length("text") <= 16 * SAMPLE_IDS)
    short = hashed_sample(short, docs.count(), SAMPLE_DOCS, ["doc_id"])
    rows = (short.mapInArrow(_encoded(shared, end_id, None), _FRAMES)
            .filter(F.col("n_tokens") <= SAMPLE_IDS).select("frame").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r.frame) for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _blocked(digest: str):
    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, first = TaskContext.get().partitionId(), 0
        ids: list = []
        counts: list = []
        frames: list = []

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = {"part": part, "first": first, "dictionary": digest, "doc_ids": ids,
                   "offsets": offsets, "n_tokens": counts, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("first", pa.int64()), ("dictionary", pa.string()),
                ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
                ("n_tokens", pa.list_(pa.int64())), ("frames", pa.binary())]))

        size = 0
        for batch in batches:
            for doc_id, n_tokens, frame in zip(*(column.to_pylist() for column in batch.columns)):
                ids.append(doc_id)
                counts.append(n_tokens)
                frames.append(frame)
                size += len(frame) + 16
                if size >= BLOCK_BYTES:
                    yield block()
                    first += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    return blocked


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) into a new corpus ``folder`` in ascending order of doc_id.

    A null text counts as empty and holds the end id alone.  Null ids come first, rows of one id
    stay together in any order, and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    shared = share_tokenizer(spark, tokenizer_file)
    dictionary = train_dictionary(docs, shared, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "digest string, bytes binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")

    # Frames are written before they are ordered: finding the ranges reads the rows once more,
    # and encoding is the costly part.
    docs.mapInArrow(_encoded(shared, end_id, dictionary), _FRAMES).write.parquet(f"{folder}/frames")
    (spark.read.parquet(f"{folder}/frames").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_blocked(digest), _BLOCKS).write.parquet(f"{folder}/blocks"))

    blocks = spark.read.parquet(f"{folder}/blocks")
    in_block = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    totals = blocks.groupBy("part").agg(F.max(F.col("first") + in_block).alias("n")).collect()
    starts, total = [], 0
    for row in sorted(totals):  # one row for each part file
        starts.append((row.part, total))
        total += row.n
    spark.createDataFrame(starts, "part int, first long").coalesce(1).write.parquet(f"{folder}/starts")


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids) of a corpus folder; ``ids`` holds little-endian uint32.

    ``start`` is the number of ids before the document.  With ``doc_ids`` only those documents'
    frames are opened.
    """
    dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    digest, known = dictionary.digest, bytes(dictionary.bytes)
    firsts = {r.part: r.first for r in spark.read.parquet(f"{folder}/starts").collect()}
    wanted = None if doc_ids is None else set(doc_ids)
    blocks = spark.read.parquet(f"{folder}/blocks")
    if doc_ids is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids)).cast("array<long>")))
    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = _decompressor(known).decompress
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError("a block was written with another dictionary")
                start, out = firsts[row["part"]] + row["first"], []
                spans = itertools.pairwise(row["offsets"])
                for doc_id, n_tokens, (a, b) in zip(row["doc_ids"], row["n_tokens"], spans):
                    if wanted is None or doc_id in wanted:
                        out.append((doc_id, start, n_tokens, unpack(row["frames"][a:b])))
                    start += n_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(opened, "doc_id long, start long, n_tokens long, ids binary")
