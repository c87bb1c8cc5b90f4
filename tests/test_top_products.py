"""Best matches and pair scores of large blocks: exact, in bounded memory, with few copies and shuffles."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from careerlens.operators import matching as ops
from careerlens.operators.top_products import top_products


def _unit_rows(n: int, dim: int, seed: int) -> np.ndarray:
    rows = np.random.default_rng(seed).normal(size=(n, dim))
    return rows / np.linalg.norm(rows, axis=1)[:, None]


@pytest.mark.parametrize("clustered", [False, True])
def test_best_products_equal_brute_force(clustered):
    queries, base = _unit_rows(1500, 8, 1), np.round(_unit_rows(3000, 8, 2), 1) / 2
    base[::3], queries[::50] = base[0], 0
    want = np.round(queries @ base.T, 4)

    def score(rows, cols):
        return np.round((queries[rows] * base[cols]).sum(axis=1), 4)

    clusters = np.argmax(base, axis=1) if clustered else None
    found = pd.concat([pd.DataFrame({"row": r, "col": c}) for r, c, _, _ in top_products(
        queries, base, 5, score, np.zeros(len(queries)), 1e-4, clusters=clusters)])
    assert found["col"].to_numpy().reshape(-1, 5).tolist() == np.argsort(-want, axis=1, kind="stable")[:, :5].tolist()


def test_memory_does_not_follow_the_number_of_pairs():
    queries, base = _unit_rows(30_000, 8, 3), _unit_rows(8_000, 8, 4)
    tracemalloc.start()
    try:
        for _ in top_products(queries, base, 3, lambda r, c: (queries[r] * base[c]).sum(axis=1), np.zeros(30_000)):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 300_000_000  # all products alone take 1,920 MB


def test_few_pairs_are_scored_exactly():
    queries, base, scored = _unit_rows(600, 16, 5), _unit_rows(30_000, 16, 6), []

    def score(rows, cols):
        scored.append(len(rows))
        return (queries[rows] * base[cols]).sum(axis=1)

    found = np.concatenate([cols for _, cols, _, _ in top_products(queries, base, 10, score, np.zeros(600))])
    assert found.reshape(-1, 10).tolist() == np.argsort(-queries @ base.T, axis=1)[:, :10].tolist()
    assert sum(scored) < 2 * 10 * 600


def test_scores_below_the_floor_do_not_count():
    queries, base = _unit_rows(40, 8, 7), _unit_rows(900, 8, 8)
    queries[0] = 0
    want, floor = queries @ base.T, np.linspace(-0.5, 1, 40)
    found = {(r, c) for rows, cols, _, _ in top_products(
        queries, base, 5, lambda r, c: (queries[r] * base[c]).sum(axis=1), np.zeros(40), floor=floor) for r, c in zip(rows, cols)}
    best = np.argsort(-want, axis=1, kind="stable")[:, :5]
    assert found == {(r, c) for r in range(40) for c in best[r] if want[r, c] >= floor[r]}


def _copies(df) -> int:
    return df.groupBy("id").count().agg(F.max("count")).first()[0]


def test_overlapping_pairs_are_not_shuffled(spark):
    postings = spark.createDataFrame([(1, "Data Engineer"), (2, "Data Engineer"), (3, None)], "id long, title string")
    resumes = spark.createDataFrame([(7, "Engineer"), (8, "Data Engineer")], "resume_id long, job_position_name string")
    pairs = ops.title_overlap_pairs(postings, resumes)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        (1, 7, ["Engineer"]), (1, 8, ["Data", "Engineer"]), (2, 7, ["Engineer"]), (2, 8, ["Data", "Engineer"])]
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    # Words are compared above every join, so what a join returns is not shuffled for another one.
    assert "array_intersect" in plan[:plan.index("Join")]
