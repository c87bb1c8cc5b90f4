"""Periodic runs of words, as in text that says the same thing over and over, by block convolution.

A run is a stretch of words that repeats with a period and that no neighbouring word extends.  Runs of
four periods or more are found one scale at a time.  At the scale B, texts are cut into blocks of B
words, and periods from B to 2B - 1 are looked for:

1. A block inside such a run comes again one period later.  Where it does, the squared differences
   between its words and those of the following window add up to zero.  One convolution gives the sums
   for all distances, by a number-theoretic transform, whose whole numbers have no rounding errors.
2. Equal distances of neighbouring blocks belong to one run, which then grows word by word to both sides.

Blocks that cannot recur are left out before: those with a word that does not come again soon enough,
and those inside a run of a smaller scale, whose longer periods are multiples of the run's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.llm.tokens import in_chunks
from careerlens.llm.words import split_words

PERIODS = 4  # the least length of a run, in periods
LEAST_WORDS = 6

# A prime of the form k * 2^30 + 1 has transforms of up to 2^30 places, and its products fit 64 bits.
_PRIME = 3 * 2 ** 30 + 1
_GENERATOR = 5
_P = np.uint64(_PRIME)
_CHUNK_BYTES = 2 << 20
_CHUNK_VALUES = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, a power of two of them."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), _PRIME)) % _P])
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row; rows have a power of two as length."""
    count, size = rows.shape
    root = pow(_GENERATOR, (_PRIME - 1) // size, _PRIME)
    if inverse:
        root = pow(root, -1, _PRIME)
    # Halves are combined from single values up: axis 1 holds the places done, axis 2 those to come.
    values = rows.reshape(count, 1, size)
    while values.shape[2] > 1:
        done, left = values.shape[1], values.shape[2] // 2
        twiddles = _powers(pow(root, left, _PRIME), done)[:done, None]
        even, odd = values[:, :, :left], values[:, :, left:] * twiddles % _P
        values = np.concatenate([(even + odd) % _P, (even + (_P - odd)) % _P], axis=1)
    values = values.reshape(count, size)
    return values * np.uint64(pow(size, -1, _PRIME)) % _P if inverse else values


def _recurrences(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and distance of all blocks of ``size`` words that come again ``size`` to 2 * size - 1 words later."""
    found = [np.zeros((2, 0), dtype=np.int64)]
    rows, places = max(1, _CHUNK_VALUES // (2 * size)), np.arange(2 * size)
    for at in range(0, len(starts), rows):
        own = starts[at:at + rows, None]
        block = np.where(places < size, codes[np.minimum(own + places, len(codes) - 1)], 0)
        # The last place is not part of any comparison.
        window = codes[np.minimum(own + size + places, len(codes) - 1)]
        # The transform of the block turned around makes the product a comparison at all distances.
        turned = np.roll(block[:, ::-1], 1, axis=1)
        products = transform(transform(turned) * transform(window) % _P, inverse=True)[:, :size]
        squares = np.cumsum(window * window % _P, axis=1)
        squares = np.concatenate([np.zeros_like(squares[:, :1]), squares], axis=1)
        squares = squares[:, size:2 * size] - squares[:, :size] + (block * block % _P).sum(axis=1, keepdims=True)
        row, distance = np.nonzero((squares + 2 * (_P - products)) % _P == 0)
        found.append(np.stack([own[row, 0], distance + size]))
    return tuple(np.concatenate(found, axis=1))


def _agreeing(codes: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int, step: int) -> np.ndarray:
    """How many words, up to ``limit``, agree from the places ``left`` and ``right`` on; ``step`` is 1 or -1."""
    count = np.zeros(len(left), dtype=np.int64)
    open_, at, width = np.arange(len(left)), 0, 8
    while len(open_) and at < limit:
        ahead = step * np.arange(at, min(at + width, limit))
        a, b = (codes[np.clip(side[open_, None] + ahead, 0, len(codes) - 1)] for side in (left, right))
        same = np.concatenate([a == b, np.zeros((len(open_), 1), dtype=bool)], axis=1)
        agree = same.argmin(axis=1)
        count[open_] += agree
        open_ = open_[agree == len(ahead)]
        at += len(ahead)
        width = min(2 * width, max(8, _CHUNK_VALUES // max(1, len(open_))))
    return count


def find_runs(codes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in an array of word codes from 1 on, by start, then period.

    The first and the last code must occur nowhere else; texts are joined by further such codes.
    """
    codes = codes.astype(np.uint64)
    order = np.argsort(codes, kind="stable")
    again = np.full(len(codes), len(codes), dtype=np.int64)  # words from each word to the next equal one
    same = codes[order[1:]] == codes[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    runs = [np.zeros((0, 3), dtype=np.int64)]
    covered = np.zeros(len(codes), dtype=np.int64)  # for each word the furthest end of a run that holds it
    size, longest = 1, 0
    while PERIODS * size <= len(codes):
        starts = np.arange(0, len(codes) - size + 1, size)
        farthest = again[:len(starts) * size].reshape(-1, size).max(axis=1)
        starts = starts[(farthest < 2 * size) & (covered[starts] < starts + 3 * size - 1)]
        start, period = _recurrences(codes, starts, size)
        fresh = covered[start] < start + period + size
        start, period = start[fresh], period[fresh]
        # The sums are known modulo a prime only, so blocks are compared once more.
        equal = _agreeing(codes, start, start + period, size, 1) == size
        start, period = start[equal], period[equal]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        opens = np.ones(len(start) + 1, dtype=bool)
        opens[1:-1] = (np.diff(start) != size) | (np.diff(period) != 0)
        first, last = np.flatnonzero(opens[:-1]), np.flatnonzero(opens[1:])
        start, end, period = start[first], start[last] + size, period[first]
        # Both sides can add less than a block.
        hopeful = end - start + 2 * (size - 1) >= (PERIODS - 1) * period
        start, end, period = start[hopeful], end[hopeful], period[hopeful]
        end = end + period + _agreeing(codes, end, end + period, size, 1)
        start = start - _agreeing(codes, start - 1, start + period - 1, size, -1)
        length = end - start
        whole = length >= np.maximum(LEAST_WORDS, PERIODS * period)
        runs.append(np.stack([start, length, period], axis=1)[whole])
        for a, b in zip(start[whole].tolist(), end[whole].tolist()):
            np.maximum(covered[a:b], b, out=covered[a:b])
        size *= 2
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each text and cut each down to its first period.

    Returns (doc_id, n_words, runs, collapsed) for each row of ``docs`` (doc_id, text).  Words are divided
    by ASCII white space.  ``runs`` lists (start, length, period) in words, by start, then period: all
    stretches of at least six words and four periods, with their smallest period, that no neighbouring
    word extends.  ``collapsed`` joins the words that are left by one space.  A null, empty or blank text
    has no runs and collapses to an empty one.  Other columns are ignored.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text", _CHUNK_BYTES):
                words = split_words(part.column("text"))
                count = np.diff(words.starts)
                # A code of its own stands before each text and after the last one.
                distinct, codes = np.unique(words.hashes, return_inverse=True)
                joints = words.starts + np.arange(part.num_rows + 1)
                joined = np.zeros(len(codes) + len(joints), dtype=np.int64)
                joined[joints] = len(distinct) + 1 + np.arange(len(joints))
                joined[joined == 0] = codes + 1
                runs = find_runs(joined)
                owner = np.searchsorted(joints, runs[:, 0], side="right") - 1
                steps = np.zeros(len(joined) + 1, dtype=np.int64)
                np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
                np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(steps[:-1]) == 0
                kept[joints] = False
                texts = []
                for row, text in enumerate(part.column("text").to_pylist()):
                    own = text.encode().split()  # bytes split at ASCII white space only
                    left = kept[joints[row] + 1:joints[row + 1]]
                    texts.append(b" ".join(own if left.all() else [own[k] for k in np.flatnonzero(left)]).decode())
                runs[:, 0] -= joints[owner] + 1
                found = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"])
                places = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count), pa.ListArray.from_arrays(places, found), pa.array(texts)],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        collapsed, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
