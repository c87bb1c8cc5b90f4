"""Hard negatives against a plain search over all pairs, and residue products against whole-number ones."""

from __future__ import annotations

import numpy as np
import pytest

from careerlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, anchor int, score string"


@pytest.mark.parametrize(("width", "largest"), [(1, 5), (7, 2_000), (64, 160), (3_000, 9), (64, 10_000_000)])
def test_products_are_exact(width, largest):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-largest, largest + 1, (n, width)) for n in (13, 21))
    a[0], b[0] = largest, -largest
    bound = float(np.sqrt((a.astype(float) ** 2).sum(1).max() * (b.astype(float) ** 2).sum(1).max()))
    primes = hard_negatives._primes(min(width, 1_024), bound)
    sides = [hard_negatives.ResidueVectors(side.astype(float), primes) for side in (a, b)]
    assert (sides[0].products(sides[1], slice(2, 9), slice(0, 21)) == a[2:9] @ b.T).all()
    assert (sides[0].products(sides[1], slice(0, 13), slice(0, 21)) == a @ b.T).all()


def _mined(rows, anchors, positives, negatives):
    out = []
    for anchor_id, anchor_label, anchor in anchors:
        scores = [(-int(np.dot(anchor, vector)), vec_id, label) for vec_id, label, vector in rows if vec_id != anchor_id]
        ranked = [(-score, vec_id, label) for score, vec_id, label in sorted(scores)]
        for score, vec_id, _ in [r for r in ranked if r[2] == anchor_label][:positives]:
            near = [r for r in ranked if r[2] != anchor_label and 50 * score <= 100 * r[0] <= 95 * score][:negatives]
            out += [(anchor_id, vec_id, rank, other, score, found) for rank, (found, other, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_match_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP_COMPONENTS", 600)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 5)
    rng = np.random.default_rng(8)
    points = rng.integers(-9, 10, (300, 6)).astype(float)
    points[40:150] = points[40]  # a third of all rows is one vector
    points[150:160] = 0
    rows = [(k, int(rng.integers(0, 3)), p.tolist()) for k, p in enumerate(points)]
    rows += [(7, 1, [1.0, 2.0]), (7, 2, [1.0, 2.0]), (400, 9, points[3].tolist())] + rows[20:30]
    odd = [(None, 1, [1.0]), (500, None, [1.0]), (501, 1, None), (502, 1, []), (503, 2, [1e200])]
    table = spark.createDataFrame([(*row, 1, "s") for row in rows + odd], SCHEMA)
    plain = [(i, label, np.pad(v, (0, 6 - len(v)))) for i, label, v in rows + odd[3:4]]
    found = hard_negatives.mine_hard_negatives(table, table.filter("vec_id % 10 = 0"), 4, 2)
    assert sorted(map(tuple, found.collect())) == _mined(plain, [r for r in plain if r[0] % 10 == 0], 4, 2)
    assert hard_negatives.mine_hard_negatives(table, table.filter("false")).count() == 0
    assert hard_negatives.mine_hard_negatives(table.filter("false"), table).count() == 0
