"""Exact search for the vectors with the largest inner products, with a KD-tree for each shard.

Vectors are dealt into shards of bounded size.  A shard's tree splits its points at the median of
the widest dimension down to small leaves, and keeps for each node the tight box around its points.
The best inner product that a box allows bounds all points inside, so a search that opens boxes
from the best bound down can stop once no open box reaches the k-th score found so far.

Every query first searches one shard.  The k-th score found there goes along to all other shards,
where most boxes then stay closed from the start.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.workspace import new_run_dir

SHARD_ROWS = 8_192
QUERY_ROWS = 1_024
LEAF_ROWS = 128

_PACKED = "part int, n int, ids binary, points binary"
_FOUND = "query_part int, query_row int, query_id long, vec_id long, score long"


def scaled(vector: Column, scale: int) -> Column:
    """Components as whole numbers, floor(scale * x); null for vectors with null or non-finite ones."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _packed(vectors: DataFrame, parts: int) -> DataFrame:
    """``vectors`` (vec_id, vector) in ``parts`` parts, each one row of arrays; empty parts have no row."""

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, frame["vector"]))
        points = np.zeros((len(frame), width))
        for row, vector in zip(points, frame["vector"]):  # shorter vectors count as ending in zeros
            row[:len(vector)] = vector
        return pd.DataFrame([[frame["part"].iloc[0], len(frame), frame["vec_id"].to_numpy(np.int64).tobytes(),
                              points.tobytes()]], columns=["part", "n", "ids", "points"])

    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    return vectors.select(part.alias("part"), "vec_id", "vector").groupBy("part").applyInPandas(pack, _PACKED)


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["points"]).reshape(row["n"], -1)


class KdTree:
    """A KD-tree over points; node k has the children 2k + 1 and 2k + 2."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_ROWS))))
        self.first_leaf, nodes = 2 ** depth - 1, 2 ** (depth + 1) - 1
        self.low, self.high = np.zeros((2, nodes, points.shape[1]))
        self.smallest = np.zeros(nodes, dtype=np.int64)
        self.ids, self.points = ids, points
        self.members = [np.arange(len(ids))] + [np.zeros(0, dtype=np.int64)] * (nodes - 1)
        for node in range(nodes):
            own = self.members[node]
            inside = points[own]
            self.low[node], self.high[node] = inside.min(axis=0), inside.max(axis=0)
            self.smallest[node] = ids[own].min()
            if node < self.first_leaf:
                middle = len(own) // 2
                order = np.argpartition(inside[:, np.argmax(self.high[node] - self.low[node])], middle)
                self.members[2 * node + 1], self.members[2 * node + 2] = own[order[:middle]], own[order[middle:]]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int,
               reached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's ``k`` best points, best first; places left over score -inf.

        Points below the score ``reached`` elsewhere may be left out.
        """
        best = np.full((len(queries), k), -np.inf)
        best_ids = np.full(best.shape, np.iinfo(np.int64).max)
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

        def undecided(node: int, rows: np.ndarray) -> np.ndarray:
            """The queries that may still find one of their best points below ``node``."""
            least, last = best[rows, -1], best_ids[rows, -1]
            # Equal scores still matter while a smaller id may win the tie.
            hopeful = (bounds[rows, node] > least) | ((bounds[rows, node] == least) & (self.smallest[node] < last))
            return rows[hopeful & (bounds[rows, node] >= reached[rows])]

        # One queue serves all queries: the node with the best bound of any query opens first, and
        # then for all queries that it can still help.
        waiting = [(-np.inf, 0, np.arange(len(queries)))]
        while waiting:
            _, node, rows = heapq.heappop(waiting)
            rows = undecided(node, rows)
            if not len(rows):
                continue
            if node >= self.first_leaf:
                self._visit(self.members[node], rows, query_ids, queries, best, best_ids, reached)
            else:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(waiting, (-bounds[rows, child].max(), child, rows))
        return best_ids, best

    def _visit(self, members, rows, query_ids, queries, best, best_ids, reached) -> None:
        ids = self.ids[members]
        scores = queries[rows] @ self.points[members].T
        scores[(ids == query_ids[rows, None]) | (scores < reached[rows, None])] = -np.inf
        better = scores.max(axis=1) >= np.maximum(best[rows, -1], np.finfo(float).min)
        rows, scores = rows[better], scores[better]
        if len(rows):
            scores = np.concatenate([best[rows], scores], axis=1)
            ids = np.concatenate([best_ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
            order = np.lexsort((ids, -scores), axis=-1)[:, :best.shape[1]]
            best[rows], best_ids[rows] = (np.take_along_axis(x, order, axis=1) for x in (scores, ids))


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both hold (vec_id, vector) with whole numbers as doubles; results are exact while products stay
    below 2^53.  Returns (query_id, rank from 1, vec_id, score), ties to the smaller vec_id, and
    fewer rows where fewer vectors exist.  A query never finds rows of its own id.  Rows with a null
    id or vector take no part; a repeated row is a candidate, or a query, as often as it occurs.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector-search")
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    vectors, queries = vectors.filter(usable), queries.filter(usable)
    # Rows of one id share a part, so with repeated ids some of the parts may stay empty.
    count = -(-vectors.count() // SHARD_ROWS)
    _packed(vectors, max(1, count)).write.parquet(f"{folder}/shards")
    _packed(queries, max(1, -(-queries.count() // QUERY_ROWS))).write.parquet(f"{folder}/queries")
    shards, blocks = spark.read.parquet(f"{folder}/shards"), spark.read.parquet(f"{folder}/queries")
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: tuple[int, KdTree] | None = None
        for batch in batches:
            for row in batch.to_pylist():
                if built is None or built[0] != row["part"]:
                    ids, points = _unpack(row)
                    built = row["part"], KdTree(ids, points)
                query_ids, wanted = _unpack({"ids": row["query_ids"], "points": row["query_points"], "n": row["m"]})
                width = max(wanted.shape[1], built[1].points.shape[1])
                if width > built[1].points.shape[1]:
                    wanted = wanted[:, :built[1].points.shape[1]]
                elif width > wanted.shape[1]:
                    wanted = np.pad(wanted, ((0, 0), (0, width - wanted.shape[1])))
                reached = np.frombuffer(row["reached"]) if row["reached"] else np.full(len(wanted), -np.inf)
                found_ids, scores = built[1].search(query_ids, wanted, k, reached)
                at, place = np.nonzero(scores > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row["query_part"], dtype=np.int32)), pa.array(at.astype(np.int32)),
                     pa.array(query_ids[at]), pa.array(found_ids[at, place]),
                     pa.array(scores[at, place].astype(np.int64))],
                    ["query_part", "query_row", "query_id", "vec_id", "score"])

    def search(pairs: DataFrame, name: str) -> DataFrame:
        pairs.join(shards, "part").mapInArrow(searched, _FOUND).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    asked = blocks.select(F.col("part").alias("query_part"), F.col("n").alias("m"),
                          F.col("ids").alias("query_ids"), F.col("points").alias("query_points"))
    home = F.col("query_part") % count
    first = search(asked.withColumn("part", home).withColumn("reached", F.lit(None).cast("binary")), "first")

    # The k-th score of each query, as one array for each block of queries.
    by_place = Window.partitionBy("query_part", "query_row").orderBy(F.desc("score"))
    kth = first.withColumn("place", F.row_number().over(by_place)).filter(F.col("place") == k)

    def gather(frame: pd.DataFrame) -> pd.DataFrame:
        size = int(frame["m"].iloc[0])
        reached = np.full(size, -np.inf)
        known = frame.dropna(subset=["score"])
        reached[known["query_row"].to_numpy(int)] = known["score"]
        return pd.DataFrame({"query_part": [frame["query_part"].iloc[0]], "reached": [reached.tobytes()]})

    reached = asked.select("query_part", "m").join(kth.select("query_part", "query_row", "score"), "query_part", "left") \
        .groupBy("query_part").applyInPandas(gather, "query_part int, reached binary")
    others = asked.join(reached, "query_part").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).filter(F.col("part") != home)
    found = first.unionByName(search(others, "others"))

    order = Window.partitionBy("query_part", "query_row", "query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
