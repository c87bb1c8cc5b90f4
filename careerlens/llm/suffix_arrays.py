"""Removing repeated byte strings with suffix arrays.

The texts that may hold repeats meet in shards (see ``passages``).  A shard's suffix array comes from
induced sorting: suffixes are classed by whether they are smaller than their right neighbour, the
leftmost ones of each smaller run are sorted by the substrings between them, and all others follow
from these in two passes over the buckets of first characters.  Passes handle whole runs of a bucket
with array operations.  Equal strings are then neighbours, and the common prefixes of neighbours, in
text order, tell where they end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.llm.passages import Unit, covered, repeated_spans
from careerlens.llm.tokens import in_chunks, text_bytes

WINDOW = 100


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last, a sentinel, counts as smaller."""
    differs = np.append(text[:-1] != text[1:], True)
    place = np.flatnonzero(differs)
    verdict = np.append(text[place[:-1]] < text[place[:-1] + 1], True)
    return np.repeat(verdict, np.diff(np.concatenate([[-1], place])))


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the sorted ``seeds`` induce."""
    size = int(text.max()) + 1

    def spread(found: np.ndarray, lists: list[list[np.ndarray]]) -> None:
        if len(found):
            chars = text[found]
            order = np.argsort(chars, kind="stable")
            found, chars = found[order], chars[order]
            bounds = np.concatenate([[0], np.flatnonzero(np.diff(chars)) + 1, [len(chars)]])
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                lists[chars[a]].append(found[a:b])

    def scan(start: list[list[np.ndarray]], chars: range, kind: bool) -> list[np.ndarray]:
        """Suffixes of one class by first character, in scanning order; ``start`` has those known."""
        made: list[list[np.ndarray]] = [[] for _ in range(size)]
        for c in chars:
            at = 0
            while at < len(made[c]):  # grows while suffixes with the same first character follow
                before = made[c][at] - 1
                before = before[before >= 0]
                spread(before[smaller[before] == kind], made)
                at += 1
            for known in start[c]:
                before = known - 1
                before = before[before >= 0]
                spread(before[smaller[before] == kind], made)
        none = np.zeros(0, dtype=np.int64)
        return [np.concatenate(part) if part else none for part in made]

    given: list[list[np.ndarray]] = [[] for _ in range(size)]
    spread(seeds, given)
    larger = scan(given, range(size), False)
    lesser = scan([[part[::-1]] for part in larger], range(size - 1, -1, -1), True)
    lesser[text[-1]] = np.array([len(text) - 1])  # nothing precedes the sentinel in order
    return np.concatenate([part for c in range(size) for part in (larger[c], lesser[c][::-1])])


def _ranked(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a short string of names, by doubling the length compared."""
    rank, length = names, 1
    while True:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        order = np.lexsort((after, rank))
        change = (rank[order][1:] != rank[order][:-1]) | (after[order][1:] != after[order][:-1])
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(change)])
        if rank[order[-1]] == len(rank) - 1 or 2 * length >= len(rank):
            return order
        length *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order; its last value must be smaller than all others."""
    if len(text) < 3:
        return np.arange(len(text))[::-1]
    smaller = _smaller(text)
    first = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    # One induction sorts the substrings from one of these places to the next.
    order = _induce(text, smaller, first)
    is_first = np.zeros(len(text), dtype=bool)
    is_first[first] = True
    order = order[is_first[order]]
    number = np.zeros(len(text), dtype=np.int64)
    number[first] = np.arange(len(first))
    ends = np.append(first[1:] + 1, len(text))
    # Equal substrings get one name.
    a, b = order[:-1], order[1:]
    length = (ends[number] - np.arange(len(text)))[order]
    same = length[:-1] == length[1:]
    step = 0
    while True:
        open_ = np.flatnonzero(same & (length[:-1] > step))
        if not len(open_):
            break
        same[open_[text[a[open_] + step] != text[b[open_] + step]]] = False
        step += 1
    names = np.empty(len(first), dtype=np.int64)
    names[number[order]] = np.concatenate([[0], np.cumsum(~same)])
    return _induce(text, smaller, first[_ranked(names)])


def _same_prefix(text: np.ndarray, places: np.ndarray, others: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``places`` and ``others`` share a prefix of ``length`` values."""
    same = np.ones(len(places), dtype=bool)
    for step in range(length):
        open_ = np.flatnonzero(same) if step % 8 == 0 else open_[same[open_]]
        same[open_] = text[places[open_] + step] == text[others[open_] + step]
    return same


def earlier_windows(contents: list[np.ndarray], ranks: list[np.ndarray]) -> list[np.ndarray]:
    """For each 100-byte window of each content, whether an equal one has a lower rank."""
    sizes = np.array([len(c) for c in contents])
    starts = np.cumsum(sizes) - sizes
    text = np.append(np.concatenate(contents).astype(np.uint16) + 1, 0).astype(np.uint16)
    rank = np.full(len(text), -1, dtype=np.int64)
    for start, own in zip(starts, ranks):
        rank[start:start + len(own)] = own
    order = suffix_array(text)
    order = order[rank[order] >= 0]
    # Neighbours are compared in the order of the text, where their prefixes lie side by side.
    previous = np.full(len(text), -1, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    places = np.flatnonzero(previous >= 0)
    joined = np.zeros(len(text), dtype=bool)
    joined[places] = _same_prefix(text, places, previous[places], WINDOW)
    heads = np.flatnonzero(~joined[order])
    least = np.repeat(np.minimum.reduceat(rank[order], heads), np.diff(np.append(heads, len(order))))
    marked = np.zeros(len(text), dtype=bool)
    marked[order] = rank[order] > least
    return [marked[start:start + len(own)] for start, own in zip(starts, ranks)]


BYTES = Unit(window=WINDOW, run=32, split=text_bytes, within_document=True, earlier=earlier_windows)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text), with
    the bytes that are left.  Earlier means a smaller id, or an earlier start in the same document.
    Strings are judged on the input and never reach over the end of a text.  A null text counts as
    empty.  Ids name documents: rows that repeat id and text get the same result, and rows without an
    id stay whole and take nothing from others.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(docs.filter("doc_id is not null"), BYTES).withColumnRenamed("doc_id", "owner")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text"):
                rows = []
                starts, data = text_bytes(part.column("text"))
                for doc_id, own, a, b in zip(part.column("doc_id").to_pylist(), part.column("spans").to_pylist(),
                                             starts[:-1], starts[1:]):
                    lost = covered(own, b - a)
                    runs = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
                    rows.append((doc_id, b - a, int(lost.sum()), runs, data[a:b][~lost].tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, F.col("doc_id") == F.col("owner"), "left") \
        .select("doc_id", "text", "spans") \
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
