"""Hard negatives for contrastive training, from exact inner products in residue arithmetic.

An anchor's positives are the rows of its own label with the largest inner products.  A hard negative
has another label and scores nearly as high as a positive, but not so high that it may be one itself.

Scores are whole numbers and must be exact, while matrix products are fastest in float32, which holds
whole numbers up to 2^24 only.  So components are reduced modulo a few small primes, one float32
product is made for each prime, and the Chinese remainder theorem puts the signed score together.

Rows and anchors are dealt into groups of bounded size.  Each pair of groups is one task, which keeps
the few best rows for each anchor, so what leaves the tasks does not grow with the pairs compared.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from careerlens.workspace import new_run_dir

# Components in a group of vectors, and vectors whose scores a task holds at once.
GROUP_COMPONENTS = 4 << 20
TILE_ANCHORS = 512
TILE_ROWS = 4_096
# Components summed before a reduction.
_INNER = 1_024
# Sums of products stay below this, so that float32 holds them and what a reduction adds.
_EXACT = 2 ** 23
# Squared lengths, and so scores, stay below this; a hundred times as much still fits a long.
LARGEST_SCORE = 2.0 ** 55
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _primes(inner: int, largest: float) -> list[int]:
    """Primes whose residues can be multiplied in float32, enough to tell all scores up to ``largest`` apart."""
    found, product = [], 1
    for n in range(int(2 * np.sqrt(_EXACT / inner)), 1, -1):
        if product > 4 * largest + 4:
            return found
        if all(n % d for d in range(2, int(n ** 0.5) + 1)):
            found.append(n)
            product *= n
    raise ValueError("scores are too large")


def _reduced(values: np.ndarray, prime: int) -> np.ndarray:
    """Whole float32 values modulo ``prime``, nearest to zero."""
    return values - np.float32(prime) * np.rint(values * np.float32(1 / prime))


class ResidueVectors:
    """Vectors of whole numbers as residues modulo several primes, ready for exact products."""

    def __init__(self, vectors: np.ndarray, primes: list[int]):
        self.primes = primes
        whole = vectors.astype(np.int64)
        self.parts = [((whole + p // 2) % p - p // 2).astype(np.float32) for p in primes]

    def products(self, other: ResidueVectors, own: slice, others: slice) -> np.ndarray:
        """The inner products of some of these vectors with some of the ``other`` ones."""
        digits: list[np.ndarray] = []
        for k, (prime, a, b) in enumerate(zip(self.primes, self.parts, other.parts)):
            digit = np.float32(0)
            for at in range(0, a.shape[1], _INNER):
                digit = _reduced(digit + a[own, at:at + _INNER] @ b[others, at:at + _INNER].T, prime)
            # Mixed radix: what the digits so far leave over, divided by the primes so far.
            for known, earlier in zip(digits, self.primes[:k]):
                digit = _reduced(_reduced(digit - known, prime) * np.float32(pow(earlier, -1, prime)), prime)
            digits.append(digit)
        scores = digits[-1].astype(np.int64)
        for digit, prime in zip(digits[-2::-1], self.primes[-2::-1]):
            scores = scores * prime + digit.astype(np.int64)
        return scores


@dataclass
class Best:
    """The best rows found so far for each of many searches."""

    count: int
    search: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @staticmethod
    def none(count: int) -> Best:
        return Best(count, *np.zeros((3, 0), dtype=np.int64))

    def add(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep ``count`` rows for each search: higher scores first, then smaller ids."""
        search, ids, scores = (np.concatenate(pair) for pair in
                               ((self.search, search), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, search))
        search = search[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < self.count
        self.search, self.ids, self.scores = search[kept], ids[order][kept], scores[order][kept]

    def least(self, searches: int) -> np.ndarray:
        """For each search the score below which nothing can be added."""
        least = np.full(searches, np.iinfo(np.int64).min)
        last = np.flatnonzero(np.arange(len(self.search)) - np.searchsorted(self.search, self.search) == self.count - 1)
        least[self.search[last]] = self.scores[last]
        return least


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):  # shorter vectors count as ending in zeros
        row[:len(vector)] = vector
    return out


def _search(anchors: pd.DataFrame, rows: pd.DataFrame, primes: list[int], same_label: bool, count: int) -> pd.DataFrame:
    """The ``count`` best rows of the same label, or of others, within each score range of each anchor.

    ``anchors`` holds the ranges as lists of their lowest and highest scores.
    """
    width = max(map(len, itertools.chain(anchors["vector"], rows["vector"])))
    asked, held = (ResidueVectors(_matrix(side["vector"], width), primes) for side in (anchors, rows))
    ranges = max(map(len, anchors["low"]))
    low, high = np.ones((len(anchors), ranges), dtype=np.int64), np.zeros((len(anchors), ranges), dtype=np.int64)
    for k, bounds in enumerate(zip(anchors["low"], anchors["high"])):
        low[k, :len(bounds[0])], high[k, :len(bounds[0])] = bounds
    labels = pd.factorize(pd.concat([anchors["label"], rows["label"]]))[0]
    anchor_labels, labels = labels[:len(anchors)], labels[len(anchors):]
    anchor_ids, ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    best = Best.none(count)
    for a, b in itertools.product(range(0, len(anchors), TILE_ANCHORS), range(0, len(rows), TILE_ROWS)):
        own, others = slice(a, a + TILE_ANCHORS), slice(b, b + TILE_ROWS)
        scores = asked.products(held, own, others)
        least = np.maximum(best.least(len(anchors) * ranges).reshape(-1, ranges)[own], low[own])
        wanted = (anchor_labels[own, None] == labels[others]) == same_label
        wanted &= (scores >= least.min(axis=1)[:, None]) & (scores <= high[own].max(axis=1)[:, None])
        wanted &= anchor_ids[own, None] != ids[others]
        at, row = np.nonzero(wanted)
        scores = scores[at, row]
        for k in range(ranges):
            inside = (scores >= least[at, k]) & (scores <= high[a + at, k])
            best.add((a + at[inside]) * ranges + k, ids[b + row[inside]], scores[inside])
    return pd.DataFrame({"anchor": anchors["anchor"].to_numpy()[best.search // ranges],
                         "range": best.search % ranges, "vec_id": best.ids, "score": best.scores})


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Both tables hold (vec_id, label, vector) with whole numbers as doubles.  An anchor's positives are
    the ``positives`` other rows of its label with the largest inner products.  A positive's hard
    negatives are the ``negatives`` best rows of other labels that score between ``low_percent`` and
    ``high_percent`` of it.  Returns (anchor_id, positive_id, rank from 1, negative_id, positive_score,
    negative_score); ties go to the smaller id, and there are fewer rows where fewer exist.

    Rows with a null id, label or vector take no part, nor do vectors whose squared length is 2^55 or
    more, since a hundred times a score must fit a long.  A repeated row counts as often as it occurs, and rows with the
    anchor's own id never do.  Other columns are ignored.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "hard-negatives")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)

    def written(table: DataFrame, name: str) -> tuple[DataFrame, Row]:
        table.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "vector").dropna() \
            .withColumn("square", square).filter(F.col("square") < LARGEST_SCORE) \
            .withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/{name}")
        held = spark.read.parquet(f"{folder}/{name}")
        return held, held.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("vector")).alias("components"),
                              F.max(F.size("vector")).alias("width"), F.max("square").alias("square")).first()

    (held, rows_are), (asked, anchors_are) = written(rows, "rows"), written(anchors, "anchors")
    if not rows_are.rows or not anchors_are.rows:
        return spark.createDataFrame([], _MINED)
    # No inner product exceeds the product of both lengths.
    primes = _primes(min(max(rows_are.width, anchors_are.width, 1), _INNER), np.sqrt(rows_are.square * anchors_are.square))
    # Fewer and larger groups send less, but each core should have one.
    cores = min(spark.sparkContext.defaultParallelism, -(-rows_are.rows // TILE_ROWS))
    row_groups = max(cores, -(-rows_are.components // GROUP_COMPONENTS))
    anchor_groups = max(1, -(-anchors_are.components // GROUP_COMPONENTS))

    def dealt(column: str, groups: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(groups)).cast("int")

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    candidates = held.select("vec_id", "label", "vector", dealt("number", row_groups).alias("x")) \
        .withColumn("y", every(anchor_groups))
    asked = asked.select(F.col("number").alias("anchor"), F.col("vec_id").alias("anchor_id"), "label", "vector")

    def searched(ranges: DataFrame, same_label: bool, count: int, name: str) -> DataFrame:
        """The best rows of each range of each anchor, with their rank; ranges are numbered from 0."""

        def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
            if own.empty or others.empty:
                return pd.DataFrame({"anchor": [], "range": [], "vec_id": [], "score": []})
            return _search(own.rename(columns={"anchor_id": "vec_id"}), others, primes, same_label, count)

        sent = ranges.withColumn("y", dealt("anchor", anchor_groups)).withColumn("x", every(row_groups))
        sent.groupBy("x", "y").cogroup(candidates.groupBy("x", "y")) \
            .applyInPandas(search, "anchor long, range int, vec_id long, score long").write.parquet(f"{folder}/{name}")
        order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "vec_id")
        return spark.read.parquet(f"{folder}/{name}").withColumn("rank", F.row_number().over(order)) \
            .filter(F.col("rank") <= count)

    anywhere = asked.withColumn("low", F.array(F.lit(-2 ** 62))).withColumn("high", F.array(F.lit(2 ** 62)))
    searched(anywhere, True, positives, "near-same") \
        .select("anchor", (F.col("rank") - 1).alias("range"), F.col("vec_id").alias("positive_id"),
                F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    chosen = spark.read.parquet(f"{folder}/positives")
    scores = chosen.groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct("range", "positive_score")))["positive_score"].alias("scores"))
    # Whole numbers from the lowest to the highest share of each score; "div" cuts towards zero.
    low = F.expr(f"transform(scores, s -> (s * {low_percent}) div 100 + int(s > 0 and (s * {low_percent}) % 100 != 0))")
    high = F.expr(f"transform(scores, s -> (s * {high_percent}) div 100 - int(s < 0 and (s * {high_percent}) % 100 != 0))")
    found = searched(asked.join(scores.select("anchor", low.alias("low"), high.alias("high")), "anchor"),
                     False, negatives, "near-others")
    return found.join(chosen, ["anchor", "range"]).join(asked.select("anchor", "anchor_id"), "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
