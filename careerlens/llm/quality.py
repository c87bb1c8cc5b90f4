"""Text quality by an additive model over surface features, with pairwise interactions.

Features describe the shape of a text: its length, the mix of characters, how often words and
lines repeat.  The model is a sum of lookup tables, one for each feature and one for each chosen
pair of features.  Boosting visits the features in turn, fits a tree of a few leaves to what is
still unexplained, and adds its leaves to the feature's table; pairs follow in the same way.
Scoring puts features into bins and adds table entries, so a score can be read off part by part.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.llm.samples import hashed_sample
from careerlens.llm.tokens import in_chunks, text_bytes
from careerlens.workspace import new_run_dir

# Labelled rows that the model is fitted on at most, picked by hash of their id; the driver holds
# their features, about 100 bytes a row.
TRAIN_ROWS = 100_000

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?'\"()-",
    "loud": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "space": b" \t\r\n", "line": b"\n",
}
FEATURES = ["log_bytes", "log_words", "word_bytes", "distinct_words", "distinct_lines", "top_word",
            "non_ascii", *_CLASSES]


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text; null and empty texts give zeros."""
    ends, data = text_bytes(texts)
    n, sizes = len(texts), np.diff(ends)
    out = np.zeros((n, len(FEATURES)), dtype=np.float32)
    if not len(data):
        return out
    filled = sizes > 0
    starts, size = ends[:-1][filled], sizes[filled].astype(np.float64)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int64) / size

    kinds = np.zeros(256, dtype=np.uint8)
    for k, members in enumerate(_CLASSES.values()):
        kinds[np.frombuffer(members, dtype=np.uint8)] |= 1 << k
    kind = kinds[data]
    shares = [share((kind >> k) & 1) for k in range(len(_CLASSES))]

    def pieces(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the pieces that end at ``mask``: how many each text has, how many differ, the commonest's count."""
        marks = np.zeros(len(data) + 1, dtype=bool)
        marks[1:][mask] = marks[ends] = True
        cuts = np.flatnonzero(marks)
        codes = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)),
                                            pa.py_buffer(data)).dictionary_encode().indices.to_numpy()
        owner = np.searchsorted(starts, cuts[:-1], side="right") - 1
        keys, counts = np.unique(owner.astype(np.int64) << 32 | codes, return_counts=True)
        first = np.searchsorted(keys >> 32, np.arange(len(starts)))
        return np.bincount(owner, minlength=len(starts)), np.diff([*first, len(keys)]), \
            np.maximum.reduceat(counts, first)

    words, distinct, top = pieces((kind >> 5) & 1 == 1)
    lines, distinct_lines, _ = pieces(data == 0x0A)
    out[filled] = np.column_stack([
        np.log1p(size), np.log1p(words), size / words, distinct / words, distinct_lines / lines, top / words,
        share(data >= 0x80), *shares])
    return out


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``edges`` are upper bounds of bins, the last one open."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], rows[:, k], side="right")]
        for a, b, table in self.pairs:
            total += table[np.searchsorted(self.pair_edges[a], rows[:, a], side="right"),
                           np.searchsorted(self.pair_edges[b], rows[:, b], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(0)


def _leaves(gradient: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """The values of a tree over ordered bins, grown leaf by leaf where a cut gains most."""
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    cuts = [0, len(gradient)]

    def gain(a: int, b: int) -> tuple[float, int]:
        left_w, right_w = w[a + 1:b] - w[a], w[b] - w[a + 1:b]
        gains = (g[a + 1:b] - g[a]) ** 2 / (left_w + 1) + (g[b] - g[a + 1:b]) ** 2 / (right_w + 1) \
            - (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)
        gains[(left_w < least) | (right_w < least)] = 0
        return (float(gains.max()), a + 1 + int(gains.argmax())) if len(gains) else (0.0, a)

    for _ in range(leaves - 1):
        best, at = max(gain(a, b) for a, b in itertools.pairwise(cuts))
        if best <= 1e-9:
            break
        cuts = sorted([*cuts, at])
    values = [(g[b] - g[a]) / (w[b] - w[a] + 1) for a, b in itertools.pairwise(cuts)]
    return np.repeat(values, np.diff(cuts))


def _quadrants(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """The best pair of cuts through a grid: its gain, and the grid of its four leaves."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    g_parts, w_parts = ([x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1],
                         x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1]] for x in (g, w))
    if not g_parts[0].size:
        return 0.0, np.zeros_like(gradient)
    gains = sum(a ** 2 / (b + 1) for a, b in zip(g_parts, w_parts)) - g[-1, -1] ** 2 / (w[-1, -1] + 1)
    gains[np.minimum.reduce([np.broadcast_to(b, gains.shape) for b in w_parts]) < least] = 0
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = [a[i, j] / (b[i, j] + 1) for a, b in zip(g_parts, w_parts)]
    grid = np.zeros_like(gradient)
    grid[:i + 1, :j + 1], grid[:i + 1, j + 1:], grid[i + 1:, :j + 1], grid[i + 1:, j + 1:] = values
    return float(gains[i, j]), grid


def fit_additive_model(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1,
                       bins: int = 64, leaves: int = 3, pairs: int = 8, pair_bins: int = 12,
                       pair_rounds: int = 40, least: float = 2.0) -> AdditiveModel:
    """Fit by cyclic boosting of the logistic loss: all features in turn, then the best pairs.

    Without rows of both labels the model is constant, at the share of label 1 (one half without rows).
    """
    n, width = rows.shape
    share = (labels.sum() + 1) / (n + 2)
    edges = [_quantile_edges(rows[:, k], bins) for k in range(width)]
    coarse = [_quantile_edges(rows[:, k], pair_bins) for k in range(width)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, [])
    if len(np.unique(labels)) < 2:
        return model
    codes = [np.searchsorted(edges[k], rows[:, k], side="right") for k in range(width)]
    total = np.full(n, model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k in range(width):
            g, w = slopes()
            size = len(edges[k]) + 1
            step = rate * _leaves(np.bincount(codes[k], g, size), np.bincount(codes[k], w, size), leaves, least)
            model.tables[k] += step
            total += step[codes[k]]

    grids = [np.searchsorted(coarse[k], rows[:, k], side="right") for k in range(width)]

    def grid_step(a: int, b: int) -> tuple[float, np.ndarray]:
        (g, w), shape = slopes(), (len(coarse[a]) + 1, len(coarse[b]) + 1)
        cell = grids[a] * shape[1] + grids[b]
        return _quadrants(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (g, w)), least)

    ranked = sorted(((grid_step(a, b)[0], a, b) for a, b in itertools.combinations(range(width), 2)), reverse=True)
    model.pairs = [(a, b, np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1))) for _, a, b in ranked[:pairs]]
    for _ in range(pair_rounds):
        for a, b, table in model.pairs:
            step = rate * grid_step(a, b)[1]
            table += step
            total += step[grids[a], grids[b]]
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all documents that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Rows (doc_id, held_out, score), one for each row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) holds 0 or 1 for some documents; other values, null ids and
    documents held out are not learned from.  ``score`` is the probability of label 1, also for
    null and empty texts, which share the features of an empty text.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "quality")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text"):
                rows = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(rows[:, k]) for k in range(len(FEATURES)))],
                    ["doc_id", *FEATURES])

    docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        described, "doc_id long, " + ", ".join(f"{name} float" for name in FEATURES)).write.parquet(folder)
    features = spark.read.parquet(folder)

    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double"))
    labelled = features.join(known, "doc_id").filter(~held_out(F.col("doc_id")))
    sample = hashed_sample(labelled, labelled.count(), train_rows, FEATURES).select(*FEATURES, "quality").toPandas()
    model = fit_additive_model(sample[FEATURES].to_numpy(np.float32), sample["quality"].to_numpy(np.float64))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy() for name in FEATURES])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.predict(rows))],
                                             ["doc_id", "score"])

    return features.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")
