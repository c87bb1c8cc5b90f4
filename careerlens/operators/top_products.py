"""The best rows of one matrix for each row of another, in bounded memory.

Inner products in single precision, far faster than exact scores, rule out nearly all pairs: a pair is
scored exactly only if its product comes within the error of what the row's ``k``-th best needs.  Products are
folded to the largest of each ``FOLD`` of them, and only these are compared with what the row needs.  Where the
columns are clustered, whole clusters are ruled out before any product, by their centre and radius.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

# The products of so many rows and columns at a time stay in the processor's cache.
ROWS, COLUMNS, PAIRS = 512, 4096, 1 << 16
FOLD = 16


def few_copies(vectors: np.ndarray, keep: int) -> np.ndarray:
    """Places of the first ``keep`` copies of each distinct row."""
    content = pd.Series([row.tobytes() for row in vectors], dtype=object)
    return np.nonzero(content.groupby(content, sort=False).cumcount().to_numpy() < keep)[0]


class _Best:
    """The ``k`` best columns so far for each of ``n`` rows, none below its ``floor``; earlier columns win ties."""

    def __init__(self, n: int, k: int, floor: np.ndarray | None):
        self.k, self.kth = k, np.full(n, -np.inf) if floor is None else floor.astype(float)
        self.rows, self.cols, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, rows: np.ndarray, cols: np.ndarray, score: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        for a in range(0, len(rows), PAIRS):
            r, c = rows[a:a + PAIRS], cols[a:a + PAIRS]
            s = score(r, c)
            new = s >= np.maximum(self.kth[r], np.finfo(float).min)
            r, c, s = (np.concatenate(both) for both in (
                (self.rows, r[new]), (self.cols, c[new]), (self.scores, s[new])))
            order = np.lexsort((c, -s, r))
            r, c, s = r[order], c[order], s[order]
            rank = np.arange(len(r)) - np.searchsorted(r, r)
            full = rank == self.k - 1
            self.kth[r[full]] = s[full]
            self.rows, self.cols, self.scores = (x[rank < self.k] for x in (r, c, s))


def _parts(base: np.ndarray, clusters: np.ndarray | None) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Column places in parts, with the centre and radius of each part."""
    if clusters is None:
        every = np.arange(len(base))
        return [every[a:a + COLUMNS] for a in range(0, len(base), COLUMNS)], np.zeros((0, 0)), np.zeros(0)
    order = np.argsort(clusters, kind="stable")
    members = np.split(order, np.nonzero(np.diff(clusters[order]))[0] + 1)
    parts = [m[a:a + COLUMNS] for m in members for a in range(0, len(m), COLUMNS)]
    centres = np.stack([base[p].mean(axis=0) for p in parts])
    return parts, centres, np.array([np.linalg.norm(base[p] - c, axis=1).max() for p, c in zip(parts, centres)])


def _transposed(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` as columns in single precision, with zeros up to a multiple of ``FOLD``."""
    out = np.zeros((vectors.shape[1], -(-len(vectors) // FOLD) * FOLD), dtype=np.float32)
    out[:, :len(vectors)] = vectors.T
    return out


def _within_reach(near: np.ndarray, need: np.ndarray, tops: np.ndarray,
                  error: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of all products that can be among the best of their row, and the new ``tops``.

    ``tops`` holds each row's largest known products, of as many different columns as are wanted, the
    smallest first.  A product may be better than one that is larger by up to ``error``.
    """
    n, width = len(near), near.shape[1] // FOLD
    folds = near.reshape(n, FOLD, width)
    largest = folds.max(axis=1)
    # The largest of different folds are different columns, so the best of a row are no worse than these.
    known = np.concatenate([tops, largest if width >= tops.shape[1] else near], axis=1)
    at = known.shape[1] - tops.shape[1]
    tops = np.partition(known, at, axis=1)[:, at:]
    need = np.maximum(np.maximum(need, tops[:, 0] - error), np.finfo(np.float32).min).astype(np.float32)
    rows, fold = np.divmod(np.flatnonzero(largest >= need[:, None]), width)
    hits = folds[rows, :, fold]
    hit, member = np.nonzero(hits >= need[rows, None])
    return rows[hit], member * width + fold[hit], hits[hit, member], tops


def top_products(queries: np.ndarray, base: np.ndarray, k: int, score: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 offset: np.ndarray, rounding: float = 0.0, spare: int = 0, clusters: np.ndarray | None = None,
                 floor: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and scores of the ``k`` best columns of each row, and how many were looked at for each.

    ``score(rows, columns)`` is ``offset[rows] + queries[rows]·base[columns]`` up to ``rounding``, or minus
    infinity for at most ``spare`` excluded columns a row.  No vector is longer than 1.  Ties go to the
    smaller column.  Scores below the row's ``floor`` do not count.  The last array names, for each result,
    the products computed for its row, once a row.
    """
    if len(base) == 0:
        return
    slack = rounding + 1.2e-7 * (base.shape[1] + 4)
    # More copies of a vector than these cannot be among the best.
    used = few_copies(base, k + spare)
    base = base[used]
    parts, centres, radii = _parts(base, None if clusters is None else clusters[used])
    quick = [_transposed(base[p]) for p in parts]
    # All products go to the same memory, since fresh memory costs as much as the products.
    products = np.empty(ROWS * max(q.shape[1] for q in quick), dtype=np.float32)
    for top in range(0, len(queries), ROWS):
        block = queries[top:top + ROWS]
        n, near_block, shift = len(block), block.astype(np.float32), offset[top:top + ROWS]
        best, seen = _Best(n, k, None if floor is None else floor[top:top + ROWS]), np.full(n, min(k + spare, len(base)))

        def exact(r: np.ndarray, c: np.ndarray) -> np.ndarray:
            return score(r + top, used[c])

        def settle(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], tops: np.ndarray) -> None:
            if found:
                r, c, value = (np.concatenate(x) for x in zip(*found))
                reach = value >= (tops[:, 0] - 2 * slack)[r]
                best.add(r[reach], c[reach], exact)

        # For a zero vector all columns tie, so these settle it.
        first = np.arange(min(k + spare, len(base)))
        zero = ~block.any(axis=1)
        flat = np.nonzero(zero)[0]
        best.add(np.repeat(flat, len(first)), np.tile(first, len(flat)), exact)
        order = np.arange(len(parts))
        if clusters is not None:
            bounds = block @ centres.T + radii * np.linalg.norm(block, axis=1)[:, None]
            order = np.argsort(-bounds.mean(axis=0), kind="stable")
        seen[~zero] = 0
        tops, waiting, n_waiting = np.full((n, k + spare), -np.inf, dtype=np.float32), [], 0
        for j in order:
            need = np.maximum(best.kth - shift - slack, tops[:, 0] - 2 * slack)
            live = ~zero if clusters is None else ~zero & (bounds[:, j] >= need)
            rows = np.nonzero(live)[0]
            if len(rows) == 0:
                continue
            near = products[:len(rows) * quick[j].shape[1]].reshape(len(rows), -1)
            np.matmul(near_block if len(rows) == n else near_block[rows], quick[j], out=near)
            near[:, len(parts[j]):] = -np.inf
            seen[rows] += len(parts[j])
            r, c, value, tops[rows] = _within_reach(near, need[rows], tops[rows], 2 * slack)
            waiting.append((rows[r], parts[j][c], value))
            n_waiting += len(r)
            # Later products rule out most of those found so far, so exact scores wait.
            if n_waiting >= PAIRS:
                settle(waiting, tops)
                waiting, n_waiting = [], 0
        settle(waiting, tops)
        heads = np.diff(best.rows, prepend=-1) != 0
        yield best.rows + top, used[best.cols], best.scores, np.where(heads, seen[best.rows], 0)
