"""Finding passages that recur anywhere in a corpus, without comparing documents.

A window is a fixed number of units (bytes or words) next to each other.  Its anchor is the smallest
hash of the short runs inside it, so equal windows have equal anchors wherever they stand.  Windows
next to each other with one anchor form a segment.

1. Anchors are counted over the whole corpus.  Few recur; the rest of the text is done with.
2. Segments with a recurring anchor are named by a digest of their content.  A passage that a third of
   the documents share becomes a few contents, each with its first place.
3. Contents may share a window only if they share a pair of neighbouring runs, too.  Those that do move,
   with their units, to the task of their anchor, where all equal windows meet.
4. A solver compares the contents of a task window by window and marks those windows that occur earlier
   in another one.  Where an anchor has more contents than a task can hold, as a short phrase in ever
   new surroundings, they are cut into single windows, which need no solver: their digests name them.
5. The first place of a content keeps all but the marked windows; every later place loses it whole.

Sets of recurring hashes travel as bitmaps of fixed size.  Another hash that shares a bit costs time,
but never changes a result.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.llm.tokens import in_chunks
from careerlens.llm.words import mix
from careerlens.operators.joins import materialize, salted_join

_BITS = 1 << 28  # 32 MB
_CHUNK = 2 << 20
# Content that a solver gets at once.  Anchors with more of it have their contents cut into single windows.
_SOLVE_BYTES = 1 << 20


@dataclass(frozen=True)
class Unit:
    """How a text column is cut into units, and what makes two windows of them compete."""

    window: int
    run: int  # units hashed together for an anchor
    # (texts) -> n + 1 starts of texts among the units, and the units
    split: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    # Whether a window may lose to an earlier one of its own document.
    within_document: bool
    # (contents, ranks) -> for each window of each content, whether an equal one has a lower rank
    earlier: Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]]


def _run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` units, a power of two, by joining runs of half the length."""
    hashed, factor, size = mix(units.astype(np.uint64) + np.uint64(1)), 0x9E3779B97F4A7C15, 1
    while size < length:
        hashed = hashed[:-size] * np.uint64(factor) + hashed[size:]
        factor, size = (factor * factor + 2) % 2 ** 64, 2 * size
    return mix(hashed)


def _runs(unit: Unit, units: np.ndarray) -> np.ndarray:
    return _run_hashes(units, unit.run) if len(units) >= unit.window else np.zeros(0, dtype=np.uint64)


def _window_minima(values: np.ndarray, length: int) -> np.ndarray:
    size = 1
    while 2 * size <= length:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (length - size)], values[length - size:]) if size < length else values


def segments(unit: Unit, starts: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of all segments; places count over all texts.

    ``runs`` holds the hashes of all runs; there are none if no window fits.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(runs):
        return none, none, none
    anchors = _window_minima(runs, unit.window - unit.run + 1)
    opens = np.zeros(len(anchors) + 1, dtype=bool)
    opens[0] = opens[-1] = True
    opens[1:-1] = anchors[1:] != anchors[:-1]
    # Windows must not reach over the end of their text.
    whole = np.zeros(int(starts[-1]) + 1, dtype=np.int32)
    ends = starts[1:]
    last = np.maximum(ends - unit.window + 1, starts[:-1])
    np.add.at(whole, starts[:-1], 1)
    np.add.at(whole, last, -1)
    whole = np.cumsum(whole)[:len(anchors)] > 0
    opens[starts[:-1][starts[:-1] < len(anchors)]] = opens[last[last < len(anchors)]] = True
    first = np.flatnonzero(opens)
    first, count = first[:-1], np.diff(first)
    kept = whole[first]
    return first[kept], count[kept], anchors[first[kept]].view(np.int64)


def _close_repeats(unit: Unit, runs: np.ndarray) -> np.ndarray:
    """Anchors that occur twice within one window's reach, as in text that repeats a short phrase.

    Windows of such text can be equal and yet lie in one segment.
    """
    if not len(runs):
        return np.zeros(0, dtype=np.int64)
    reach = unit.window - unit.run + 1
    margin = np.full(reach - 1, np.uint64(2 ** 64 - 1))
    # A run is an anchor if the largest minimum of the windows around it is its own hash.
    highest = ~_window_minima(np.concatenate([margin, ~_window_minima(runs, reach), margin]), reach)
    place = np.flatnonzero(highest == runs)
    close = (runs[place[1:]] == runs[place[:-1]]) & (np.diff(place) < unit.window)
    return np.unique(runs[place[1:][close]]).view(np.int64)


def _bitmap(rows: DataFrame, column: str) -> np.ndarray:
    """Which hashes ``column`` holds, as a bitmap."""
    place = F.pmod(F.col(column), F.lit(_BITS)) + 1
    found = rows.groupBy(F.bitmap_bucket_number(place).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((_BITS // 32_768, 4_096), dtype=np.uint8)
    for row in found:  # at most 8,192 rows of 4 KB
        bits[row.bucket - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.reshape(-1)


def _recurring_anchors(docs: DataFrame, unit: Unit) -> np.ndarray:
    """The bitmap of anchors that occur in more than one segment (or document, if that is what counts)."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text", _CHUNK):
                starts, units = unit.split(part.column("text"))
                runs = _runs(unit, units)
                first, _, anchor = segments(unit, starts, runs)
                owner = part.column("doc_id").to_numpy()[np.searchsorted(starts, first, side="right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(owner)], ["anchor", "doc_id"])
                if unit.within_document:
                    close = np.repeat(_close_repeats(unit, runs), 2)
                    yield pa.RecordBatch.from_arrays([pa.array(close), pa.array(np.zeros_like(close))],
                                                     ["anchor", "doc_id"])

    found = docs.mapInArrow(anchors, "anchor long, doc_id long").groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n"))
    return _bitmap(found.filter(F.col("n") > 1 if unit.within_document else F.col("low") < F.col("high")), "anchor")


def _in_bits(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    place = anchor % _BITS
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


_PLACE = "anchor long, digest long, doc_id long, first long, n int"
_MARKED = "anchor long, digest long, doc_id long, first long, marks array<int>"


def _solved(unit: Unit, rows: list[dict], dtype) -> pa.RecordBatch:
    """Marked runs of windows, as from, to, from, to, ..., of different segments."""
    contents = [np.frombuffer(row["content"], dtype=dtype) for row in rows]
    # Ranks order the places of all windows: by document, and by place in it where that counts.
    docs = np.repeat([row["doc_id"] for row in rows], [row["n"] for row in rows])
    places = np.concatenate([np.arange(row["first"], row["first"] + row["n"]) for row in rows])
    order = np.lexsort((places, docs))
    change = np.concatenate([[True], np.diff(docs[order]) != 0])
    if unit.within_document:
        change[1:] |= np.diff(places[order]) != 0
    ranks = np.empty(len(docs), dtype=np.int64)
    ranks[order] = np.cumsum(change)
    ranks = np.split(ranks, np.cumsum([row["n"] for row in rows])[:-1])
    marks = []
    for marked in unit.earlier(contents, ranks):
        marks.append(np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8))).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array([row[k] for row in rows], pa.int64()) for k in ("anchor", "digest", "doc_id", "first")]
        + [pa.array(marks, pa.list_(pa.int32()))], ["anchor", "digest", "doc_id", "first", "marks"])


def _window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` units, each from the two longest runs at its ends."""
    size = 1 << (length.bit_length() - 1)
    runs = _run_hashes(units, size)
    return mix(runs[:len(runs) - (length - size)] * np.uint64(0x9E3779B97F4A7C15) + runs[length - size:])


def _marked_windows(contents: DataFrame, unit: Unit, dtype) -> DataFrame:
    """What the solver marks, for anchors with any number of contents; each window is named by its hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "content", _SOLVE_BYTES):
                units = np.frombuffer(b"".join(part.column("content").to_pylist()), dtype=dtype)
                count = part.column("n").to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(count)), count)
                at = np.arange(len(row)) - (np.cumsum(count) - count)[row]
                size = count + unit.window - 1
                hashed = _window_hashes(units, unit.window)[(np.cumsum(size) - size)[row] + at]
                yield pa.RecordBatch.from_arrays(
                    [part.column(k).take(pa.array(row)) for k in ("anchor", "digest", "doc_id", "first")]
                    + [pa.array(at.astype(np.int32)), pa.array(hashed.view(np.int64))],
                    ["anchor", "digest", "doc_id", "first", "at", "window"])

    schema = "anchor long, digest long, doc_id long, first long, at int, window long"
    found = materialize(contents.mapInArrow(windows, schema), "windows").withColumn("key", F.struct("anchor", "window"))
    # Places in one document only compete where that counts.
    place = F.struct("doc_id", (F.col("first") + F.col("at") if unit.within_document else F.lit(0)).alias("place"))
    recurring = found.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high")) \
        .filter("low < high").select("key", "low")
    # One row for each content again, or each of its windows would meet all its places.
    return salted_join(found, recurring, "key", F.struct("doc_id", "first")).filter(place > F.col("low")) \
        .groupBy("anchor", "digest", "doc_id", "first") \
        .agg(F.flatten(F.collect_list(F.array("at", F.col("at") + 1))).alias("marks"))


def _may_repeat_itself(content: bytes, n: int, window: int) -> bool:
    """Whether two of a content's ``n`` windows may be equal; the bytes that all windows share then recur."""
    return n >= window or content.find(content[n - 1:window], n) >= 0


def _places(docs: DataFrame, unit: Unit) -> DataFrame:
    """All segments with a recurring anchor, their digests, and the pairs of runs that windows choose in them."""
    bits = docs.sparkSession.sparkContext.broadcast(_recurring_anchors(docs, unit))

    def recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text", _CHUNK):
                starts, units = unit.split(part.column("text"))
                runs = _runs(unit, units)
                first, count, anchor = segments(unit, starts, runs)
                kept = _in_bits(bits.value, anchor)
                first, count, anchor = first[kept], count[kept], anchor[kept]
                row = np.searchsorted(starts, first, side="right") - 1
                raw, size = units.tobytes(), units.itemsize
                contents = [raw[size * a:size * b] for a, b in
                            zip(first.tolist(), (first + count + unit.window - 1).tolist())]
                digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), dtype=np.uint64, count=len(contents))
                alone = [unit.within_document and _may_repeat_itself(c, n, unit.window)
                         for c, n in zip(contents, count.tolist())]
                # Equal windows also choose the same pair of neighbouring runs.
                window = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                owner = np.repeat(np.arange(len(count)), count)
                if len(window):
                    pairs = mix(runs[:-unit.run] * np.uint64(0x9E3779B97F4A7C15) + runs[unit.run:])
                    chosen = _window_minima(pairs, unit.window - 2 * unit.run + 1)[window]
                    # Neighbouring segments share pairs, too, but never an anchor.
                    chosen = mix(chosen * np.uint64(0x9E3779B97F4A7C15) + anchor[owner].view(np.uint64))
                    fresh = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])])
                    chosen, owner = chosen[fresh], owner[fresh]
                else:
                    chosen = np.zeros(0, dtype=np.uint64)
                pairs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(count) + 1)).astype(np.int32)),
                    pa.array((chosen >> np.uint64(32)).astype(np.uint32).view(np.int32)))  # a bitmap needs no more
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(digests.view(np.int64)), pa.array(part.column("doc_id").to_numpy()[row]),
                     pa.array(first - starts[row]), pa.array(count.astype(np.int32)), pa.array(alone, pa.bool_()), pairs],
                    ["anchor", "digest", "doc_id", "first", "n", "alone", "pairs"])

    found = materialize(docs.mapInArrow(recurring, f"{_PLACE}, alone boolean, pairs array<int>"), "passage-places")
    bits.destroy()  # every executor holds a copy
    return found


def _contents_to_compare(docs: DataFrame, owners: DataFrame, unit: Unit) -> DataFrame:
    """The units of those contents that may share a window with another one, or hold one twice."""
    # A pair counts once for each content.
    pairs = owners.select(F.explode(F.array_distinct("pairs")).alias("pair"))
    bits = docs.sparkSession.sparkContext.broadcast(
        _bitmap(pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "pair"))

    def comparable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column("pairs")
            known = np.concatenate([[0], np.cumsum(_in_bits(bits.value, pairs.flatten().to_numpy()))])
            ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
            kept = (known[ends[1:]] > known[ends[:-1]]) | batch.column("alone").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(kept)).select(["anchor", "digest", "doc_id", "first", "n"])

    places = materialize(owners.select("anchor", "digest", "doc_id", "first", "n", "alone", "pairs")
                         .mapInArrow(comparable, _PLACE), "places-to-compare")
    bits.destroy()
    wanted = places.groupBy(F.col("doc_id").alias("owner")).agg(
        F.collect_list(F.struct("anchor", "digest", "first", "n")).alias("wanted"))
    ids = docs.sparkSession.sparkContext.broadcast(_bitmap(places, "doc_id"))

    def concerned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_in_bits(ids.value, batch.column("doc_id").to_numpy())))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text", _CHUNK):
                starts, units = unit.split(part.column("text"))
                raw, size, rows = units.tobytes(), units.itemsize, []
                for at, end, doc_id, wanted in zip(starts[:-1].tolist(), starts[1:].tolist(), part.column("doc_id").to_pylist(),
                                                   part.column("wanted").to_pylist()):
                    for place in wanted:
                        first = at + place["first"]
                        content = raw[size * first:size * min(first + place["n"] + unit.window - 1, end)]
                        # Rows of one id can hold different texts.
                        if xxhash.xxh3_64_intdigest(content) == place["digest"] % 2 ** 64:
                            rows.append(place | {"doc_id": doc_id, "content": content})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("anchor", pa.int64()), ("digest", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()),
                     ("n", pa.int32()), ("content", pa.binary())]))

    # Most texts hold nothing to compare and need not move.
    own = docs.select("doc_id", "text").mapInArrow(concerned, "doc_id long, text string")
    contents = materialize(own.join(wanted, F.col("doc_id") == F.col("owner")).select("doc_id", "text", "wanted")
                           .mapInArrow(cut_out, f"{_PLACE}, content binary"), "passage-contents")
    ids.destroy()
    return contents


def _marked(contents: DataFrame, unit: Unit) -> DataFrame:
    """The runs of windows, as from, to, from, to, ..., that occur earlier in another content."""
    dtype = unit.split(pa.array(["a"]))[1].dtype
    large = materialize(contents.groupBy("anchor").agg(F.sum(F.octet_length("content")).alias("size"))
                        .filter(F.col("size") > _SOLVE_BYTES).select("anchor"), "large-anchors")

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        held: list[dict] = []
        size = 0
        for _, group in itertools.groupby(rows, key=lambda row: row["anchor"]):
            own = list(group)
            if len(own) > 1 or unit.within_document and _may_repeat_itself(own[0]["content"], own[0]["n"], unit.window):
                added = sum(len(row["content"]) for row in own)
                if held and size + added > _SOLVE_BYTES:
                    yield _solved(unit, held, dtype)
                    held, size = [], 0
                held += own
                size += added
        if held:
            yield _solved(unit, held, dtype)

    marked = contents.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(solved, _MARKED).filter(F.size("marks") > 0)
    if not large.isEmpty():
        marked = marked.unionByName(_marked_windows(contents.join(large, "anchor", "left_semi"), unit, dtype))
    return materialize(marked, "passage-marks")


def repeated_spans(docs: DataFrame, unit: Unit) -> DataFrame:
    """Rows (doc_id, spans): units from, to (exclusive), from, to, ... covered by repeated windows.

    ``docs`` holds (doc_id, text) without null ids.  Documents that lose nothing have no row; spans of
    one document may overlap and come in any order.
    """
    found = _places(docs, unit)
    place = F.min(F.struct("doc_id", "first")).alias("place")
    owners = materialize(found.groupBy("anchor", "digest").agg(
        place, F.count(F.lit(1)).alias("copies"), F.max("n").alias("n"), F.max("alone").alias("alone"),
        F.first("pairs").alias("pairs")).select("anchor", "digest", "place.*", "copies", "n", "alone", "pairs"), "passage-owners")
    marked = _marked(_contents_to_compare(docs, owners, unit), unit)

    def spans(first, marks):
        # A run of windows covers its units up to the end of its last window.
        return F.transform(marks, lambda m, k: first + m + F.when(k % 2 == 1, unit.window - 1).otherwise(0))

    found = found.drop("alone", "pairs")
    owner = owners.filter("copies > 1").select(
        "anchor", "digest", F.col("doc_id").alias("owner"), F.col("first").alias("owner_first"))
    later = found.join(owner, ["anchor", "digest"]).filter(
        (F.col("doc_id") > F.col("owner")) | (F.lit(unit.within_document) & (F.col("first") > F.col("owner_first"))
                                              & (F.col("doc_id") == F.col("owner"))))
    lost = later.select("doc_id", F.array(F.col("first"), F.col("first") + F.col("n") + unit.window - 1).alias("spans"))
    if not unit.within_document:
        # All places in the owner's document lose what other documents had before it.
        marked = found.join(marked.select("anchor", "digest", "doc_id", "marks"), ["anchor", "digest", "doc_id"])
    return lost.unionByName(marked.select("doc_id", spans(F.col("first"), F.col("marks")).alias("spans"))) \
        .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def covered(spans: list[int] | None, size: int) -> np.ndarray:
    """Which of ``size`` units the spans cover."""
    steps = np.zeros(size + 1, dtype=np.int64)
    if spans is not None and len(spans):
        ends = np.minimum(np.asarray(spans, dtype=np.int64), size)
        np.add.at(steps, ends[::2], 1)
        np.add.at(steps, ends[1::2], -1)
    return np.cumsum(steps[:-1]) > 0
