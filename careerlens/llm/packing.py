"""Packing documents into training sequences by best fit over a histogram of lengths.

Only lengths decide how well documents fit together, and there are no more lengths than a
sequence has tokens.  So the plan is made from counts: how many pieces there are of each length
gives, longest first, how many sequences take a piece of that length next to what they already
hold.  The plan is a small table of slots, and each piece takes the slot of its rank among the
pieces of its length.  Planning costs the same for a thousand documents and for a billion.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careerlens.llm.tokens import in_chunks, share_tokenizer, worker_encoder
from careerlens.workspace import new_run_dir

# Ranks are counted in this many groups for each length, so that one common length is split.
RANK_GROUPS = 1_024

_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, ids binary"
_SLOTS = "length int, first_rank long, last_rank long, first_sequence long, offset int, per_sequence int"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing slots for ``counts`` pieces of each length.

    Each row (length, first_rank, last_rank, first_sequence, offset, per_sequence) places the
    pieces of that length with those ranks (from 0): ``per_sequence`` of them one after the other
    from ``offset`` in each sequence from ``first_sequence`` on.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # runs of sequences by room left
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, room = 0, counts[length], length
        while left:
            while room <= capacity and not free[room]:
                room += 1
            if room > capacity:
                fitting = capacity // length
                first, n, room = opened, -(-left // fitting), capacity
                opened += n
            else:
                first, n = free[room].pop()
            fitting = room // length
            used = min(n, -(-left // fitting))
            if used < n:
                free[room].append((first + used, n - used))
            placed = min(left, used * fitting)
            slots.append((length, rank, rank + placed - 1, first, capacity - room, fitting))
            in_last = placed - (used - 1) * fitting
            if used > 1:
                free[room - fitting * length].append((first, used - 1))
            free[room - in_last * length].append((first + used - 1, 1))
            rank, left, room = rank + placed, left - placed, length
    return slots


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text), append ``end_id`` and cut what is longer than ``capacity``.

    Of a longer document the first piece takes the remainder, all others are full.  A null text
    counts as empty and gives one piece, the end id.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in batches:
            for part in in_chunks(batch, "text"):
                ids, starts = encoder.encode(part.column("text"))
                raw, rows = ids.astype("<u4", copy=False).tobytes(), []
                for doc_id, (a, b) in zip(part.column("doc_id").to_pylist(), itertools.pairwise(starts.tolist())):
                    own, n = raw[4 * a:4 * b] + end, b - a + 1
                    at = 0
                    for piece, to in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                        held = own[4 * at:4 * to]
                        rows.append((doc_id, piece, at, to - at, zlib.crc32(held), held))
                        at = to
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into as few sequences of at most ``capacity`` tokens as it can.

    Returns a row for each piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32, ids (little-endian uint32), sequence_id and offset in that sequence.
    Pieces fill a sequence without gaps from offset 0.  Repeated rows and null ids are packed like
    any others; no document at all gives no rows.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "packing")
    # The row key tells rows of one document apart even where ids repeat or are null.
    cut_pieces(docs, tokenizer_file, end_id, capacity) \
        .withColumn("row_key", F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    keys = pieces.select("row_key", "length",
                         F.pmod(F.xxhash64("row_key"), F.lit(RANK_GROUPS)).cast("int").alias("rank_group"))
    sizes = keys.groupBy("length", "rank_group").agg(F.count(F.lit(1)).alias("n"))
    # At most ``capacity`` lengths and RANK_GROUPS groups, whatever the number of documents.
    before = sizes.select("length", "rank_group", (F.sum("n").over(
        Window.partitionBy("length").orderBy("rank_group")) - F.col("n")).alias("before"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = F.broadcast(spark.createDataFrame(plan_slots(counts, capacity), _SLOTS))

    ranked = keys.withColumn("in_group", F.row_number().over(
        Window.partitionBy("length", "rank_group").orderBy("row_key")) - 1) \
        .join(before, ["length", "rank_group"]).withColumn("rank", F.col("before") + F.col("in_group"))
    within = F.col("rank") - F.col("first_rank")
    placed = ranked.join(slots, (ranked["length"] == slots["length"])
                         & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        "row_key", (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("offset") + within % F.col("per_sequence") * ranked["length"]).cast("long").alias("offset"))
    return pieces.join(placed, "row_key").drop("row_key")
