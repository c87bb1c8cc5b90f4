"""Top-k recommendations that skip posting clusters which cannot reach a candidate's top k.

The pool's unit description vectors are clustered with MLlib k-means.  For a candidate with
query ``q = 0.4·ô + 0.4·ŝ`` and constant ``c = 0.2·cos(r, o)`` every posting ``d`` of a cluster
with centre ``μ`` and radius ``ρ`` (largest distance of a member to ``μ``) scores at most
``μ·q + ρ·|q| + c`` (Cauchy-Schwarz).  Each task takes the clusters of its block from the most
promising one on and compares a candidate only with those whose bound reaches its k-th best score so
far.  Every skipped posting scores strictly below that, so the result equals the exhaustive ranking
while most pairs are never compared when clusters are tight.

The clusters are fitted on at most ``FIT_ROWS`` postings; every posting is then assigned to one.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.operators.joins import materialize
from careerlens.operators.scoring import CANDIDATE_VECTORS, _assign_blocks, final_top_k, local_top_k, ordered_pool

log = logging.getLogger(__name__)

FIT_ROWS = 100_000
MOST_CLUSTERS = 256


def _unit(vec: str):
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.when(norm > 0, F.transform(vec, lambda x: x.cast("double") / norm)).otherwise(
        F.transform(vec, lambda x: F.lit(0.0)))


def clustered_pool(ordered: DataFrame, seed: int = 0) -> DataFrame:
    """``place``, ``description_vec`` and ``cluster`` of each posting of a pool that is not empty."""
    vectors = ordered.select("place", "description_vec", array_to_vector(_unit("description_vec")).alias("_f"))
    n_pool = ordered.count()
    share = F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(n_pool)) < FIT_ROWS
    n_clusters = max(1, min(MOST_CLUSTERS, int(math.sqrt(n_pool))))
    model = KMeans(k=n_clusters, seed=seed, maxIter=10, featuresCol="_f", predictionCol="cluster").fit(
        vectors.filter(share))
    return model.transform(vectors).drop("_f")


def pruned_top_k(candidate_vecs: DataFrame, pool: DataFrame, k: int = 10, dim: int = 64, seed: int = 0,
                 block_rows: int | None = None) -> DataFrame:
    """The ``k`` best pooled postings per candidate, comparing only with clusters that can matter."""
    fields = ["title", "company"]
    ordered = ordered_pool(pool, fields)
    clustered = ordered.select("place", "description_vec", F.lit(0).alias("cluster")) if ordered.isEmpty() else \
        materialize(clustered_pool(ordered, seed), "clusters")
    cands = materialize(candidate_vecs.select(*CANDIDATE_VECTORS), "candidates")
    left, right = _assign_blocks(cands, clustered, "place", block_rows)
    best = materialize(local_top_k(left, right, ["cblock", "pblock"], k, dim, cluster="cluster"), "block-best")
    log.info("pruned search compared %s of %d pairs", best.agg(F.sum("compared")).first()[0] or 0,
             cands.count() * clustered.count())
    return final_top_k(best, ordered, fields, k)
