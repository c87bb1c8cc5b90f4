"""Whole text columns as arrays of word hashes.

Words are runs of characters other than ASCII white space.  Arrow splits and groups them, so each
distinct word of a batch is hashed once and Python never holds the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from careerlens.llm.tokens import text_bytes

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """The words of n texts one after the other; text k has those from ``starts[k]`` to ``starts[k + 1]``."""

    starts: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray  # bytes from the start of the batch's data
    ends: np.ndarray
    data: np.ndarray

    def text(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive) joined by one space."""
        return b" ".join(self.data[b:e].tobytes() for b, e in zip(self.begins[first:last], self.ends[first:last]))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text with 64-bit hashes; ``lower`` turns A-Z into a-z first.  Nulls have none."""
    ends, data = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    edges = inside[1:] != inside[:-1]
    begins, stops = edges & inside[1:], edges & inside[:-1]
    # A word also ends where its text does.
    joints = ends[(ends > 0) & (ends < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]
    begins[joints] = stops[joints] = True
    cuts, begins, stops = map(np.flatnonzero, (begins | stops, begins, stops))
    if not len(begins):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(len(texts) + 1, dtype=np.int64), none.astype(np.uint64), none, none, data)
    cells = pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    cells = cells.take(pa.array(np.searchsorted(cuts, begins))).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh64_intdigest, cells.dictionary.to_pylist()), dtype=np.uint64,
                        count=len(cells.dictionary))
    return Words(np.searchsorted(begins, ends), known[cells.indices.to_numpy()], begins, stops, data)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` values next to each other; there are len - length + 1."""
    n = max(0, len(values) - length + 1)
    out = np.full(n, np.uint64(length))
    for k in range(length):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + values[k:k + n])
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes.

    A text with fewer words has one shingle, all of it; one without words has none.
    """
    runs = run_hashes(words.hashes, size)
    out = []
    for a, b in zip(words.starts[:-1], words.starts[1:]):
        if b - a >= size:
            out.append(distinct(runs[a:b - size + 1]))
        else:
            out.append(run_hashes(words.hashes[a:b], b - a) if b > a else runs[:0])
    return out
