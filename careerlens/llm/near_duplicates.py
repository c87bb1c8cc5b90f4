"""Groups of near-duplicate documents: MinHash finds families, full shingle sets confirm links.

1. Each document becomes its set of word shingles.  Documents with equal sets form a class, and only
   the smallest id of a class goes on.
2. One pass of a hash deals a set's shingles into bins and keeps the smallest of each.  An empty bin
   copies the bin that a hash of its own number and of the attempt names, until one is filled.  Bands
   of bins are bucket keys.
3. A bucket links its members to its smallest id only: as many candidate links as members, never
   their pairs.  Linked documents form a family.
4. Only within families are sets compared.  A family is cut into blocks of bounded size.  First each
   block is compared on its own, with a few members of the family that visit every block and so tie
   the copies of all blocks together.
5. In a family of several blocks, documents outside its largest group then meet all other members.
   Those of the largest group are linked already and need not be compared with each other.

Each task is small, and what leaves it is one link for each document at most.  Family members meet
whatever bucket they shared, so a pair is compared even if no bucket held both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.llm.components import components
from careerlens.llm.tokens import in_chunks
from careerlens.llm.words import mix, shingle_sets, split_words
from careerlens.workspace import new_run_dir

# With a similarity of 0.85, a pair shares no band with a probability of 7 in a billion (0.8: 3 in a
# million); unrelated texts practically never share one.
BANDS = 32
BAND_BINS = 5
# A block of a family holds about this many documents, and shingles.
BLOCK_DOCS = 100
BLOCK_SHINGLES = 100_000
# Members, on average, that visit every block of their family.
VISITORS = 10

_EMPTY = np.uint64(2 ** 64 - 1)
_BINS = BANDS * BAND_BINS


def _donors() -> np.ndarray:
    """For each bin, the bins it turns to while it is empty, one attempt after the other."""
    bins, attempts = np.meshgrid(np.arange(_BINS, dtype=np.uint64), np.arange(4 * _BINS, dtype=np.uint64), indexing="ij")
    return (mix(mix(bins + np.uint64(1)) + attempts) % np.uint64(_BINS)).astype(np.int64)


_DONORS = _donors()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a set, one for each band; the set must not be empty."""
    hashed = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    bins = np.full(_BINS, _EMPTY)
    np.minimum.at(bins, (hashed % np.uint64(_BINS)).astype(np.int64), hashed)
    empty = np.flatnonzero(bins == _EMPTY)
    if len(empty):
        filled = bins[_DONORS[empty]] != _EMPTY
        donor = _DONORS[empty, filled.argmax(axis=1)]
        # A bin that never met a filled one in all its attempts takes the first filled bin.
        bins[empty] = np.where(filled.any(axis=1), bins[donor], bins[np.argmax(bins != _EMPTY)])
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bins.reshape(BANDS, BAND_BINS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def _link_groups(sets: list[np.ndarray], split: int, percent: int) -> np.ndarray:
    """The smallest position that each set is linked to, directly or through others.

    With a ``split`` only sets on different sides of that position are compared.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    shared = np.bincount(column)[column] > 1  # shingles of a single set add to no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 8_192):
        a, b = np.searchsorted(column, [first, first + 8_192])
        present = np.zeros((len(sets), 8_192), dtype=np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        common += present @ present.T
    sizes = np.array([len(s) for s in sets])
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    if split:
        linked[:split, :split] = linked[split:, split:] = False
    np.fill_diagonal(linked, True)
    groups = np.arange(len(sets))
    while True:
        lower = np.where(linked, groups, len(sets)).min(axis=1)
        if (lower == groups).all():
            return groups
        groups = lower


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each row of ``docs`` (doc_id, text).

    Two documents are linked if ``100 * intersection >= percent * union`` holds for their sets of
    shingles, with A-Z lower-cased.  ``component_id`` is the smallest id reachable over links, the
    document's own included.  A text with fewer words than a shingle is one shingle; null, empty and
    blank texts have none and are linked with nothing.  Rows of equal id and text are copies of each
    other.  Rows without id keep a null component and link nothing.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text"):
                sets = shingle_sets(split_words(part.column("text"), lower=True), shingle_words)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) for s in sets]),
                    pa.array([band_keys(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "bands"])

    docs.mapInArrow(sketched, "doc_id long, n_shingles long, digest binary, bands array<long>") \
        .write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    usable = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    usable.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    members = usable.join(classes.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"]) \
        .select("doc_id", F.explode("bands").alias("bucket"))
    members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")) \
        .filter("centre < last").select("bucket", "centre").write.parquet(f"{folder}/buckets")
    stars = members.join(spark.read.parquet(f"{folder}/buckets"), "bucket").select(
        F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    families = components(stars).select(F.col("id").alias("member"), F.col("component").alias("family"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text"):
                sets = shingle_sets(split_words(part.column("text"), lower=True), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("family"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "family", "n", "shingles"])

    docs.join(families.hint("shuffle_hash"), F.col("doc_id") == F.col("member")).select("doc_id", "family", "text") \
        .mapInArrow(full_sets, "doc_id long, family long, n long, shingles binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    sets.groupBy("family").agg(F.count(F.lit(1)).alias("members"), F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")) \
        .write.parquet(f"{folder}/blocks")

    def confirmed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["second", "doc_id"], ignore_index=True)
        across = frame["x"].iloc[0] != frame["y"].iloc[0]
        split = int((~frame["second"]).sum()) if across else 0
        if across and split in (0, len(frame)):
            return pd.DataFrame({"a": [], "b": []})
        groups = _link_groups([np.frombuffer(s, dtype=np.uint64) for s in frame["shingles"]], split, percent)
        ids = frame["doc_id"].to_numpy()
        found = groups != np.arange(len(groups))
        return pd.DataFrame({"a": ids[found], "b": ids[groups[found]]})

    def linked(dealt: DataFrame, name: str) -> DataFrame:
        dealt.groupBy("family", "x", "y").applyInPandas(confirmed, "a long, b long").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def all_of(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    placed = sets.join(spark.read.parquet(f"{folder}/blocks"), "family").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    visits = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.ceil(F.col("members") / VISITORS)) == 0
    # Within a block x equals y, and all are compared.
    near = linked(placed.withColumn("x", F.explode(F.when(visits, all_of("blocks")).otherwise(F.array("block")))).select(
        "family", "x", F.col("x").alias("y"), F.lit(False).alias("second"), "doc_id", "shingles"), "links-within")

    groups = components(near).select(F.col("id").alias("member"), F.col("component").alias("group"))
    split = placed.filter("blocks > 1").select("family", "doc_id").join(groups, F.col("doc_id") == F.col("member"), "left") \
        .select("family", "doc_id", F.coalesce("group", "doc_id").alias("group"))
    largest = split.groupBy("family", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("family").agg(
        F.max(F.struct("n", "group"))["group"].alias("largest"))
    split.join(largest, "family").filter("group != largest").select("family", F.col("doc_id").alias("member")) \
        .write.parquet(f"{folder}/apart")
    apart = spark.read.parquet(f"{folder}/apart")
    # Blocks of documents apart (x) meet blocks of all members (y, from -1 down, so that x never equals y).
    open_ = placed.join(apart.groupBy("family").agg(F.count(F.lit(1)).alias("n_apart")), "family").withColumn(
        "apart_blocks", F.least("blocks", F.ceil(F.col("n_apart") * F.col("blocks") / F.col("members"))).cast("int"))
    columns = ["family", "x", "y", "second", "doc_id", "shingles"]
    every = open_.withColumn("x", F.explode(all_of("apart_blocks"))).withColumn("y", -1 - F.col("block")) \
        .withColumn("second", F.lit(True)).select(columns)
    lone = open_.join(apart.select("member"), F.col("doc_id") == F.col("member"), "left_semi") \
        .withColumn("x", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("apart_blocks")).cast("int")) \
        .withColumn("y", F.explode(F.sequence(F.lit(-1), -F.col("blocks"), F.lit(-1)))).withColumn("second", F.lit(False)).select(columns)
    far = linked(lone.unionByName(every), "links-across")
    joined = components(near.unionByName(far))
    classes.join(joined, F.col("first_id") == F.col("id"), "left").select(
        "digest", "n_shingles", F.coalesce("component", "first_id").alias("component_id")).write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    return sketches.join(named, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
