"""A small ReLU network that predicts the match score from skill indicators, trained on Spark.

Training is data-parallel model averaging.  The rows are dealt into shards by a hash of their key and
written once in that order, with as many parts as the cluster has cores.  In each epoch a task
starts every shard of its part from the current weights, runs RMSprop one row per step, and adds the
shard's model to one sum.  One array leaves a task, whatever number of rows it read; the arrays are
added up in a tree.  With one shard this is exactly the serial one-row-per-step loop.
A rerun with the same seed has the same shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.operators.joins import materialize

HIDDEN = (64, 32, 16, 8)
LEARNING_RATE = 1e-3
EPOCHS = 10
# RMSprop smoothing constant and epsilon.
RMS_ALPHA = 0.99
RMS_EPS = 1e-8
# Training rows per shard; shard models are averaged every epoch.
ROWS_PER_SHARD = 256
# A shard above this many rows (a key that repeats) is trained in pieces.
LONGEST_SHARD = 16 * ROWS_PER_SHARD
# Parameter sums that one task, or the driver, adds up.
FAN_IN = 32


@dataclass
class ScoreModel:
    """Layer weights and biases; the input is the held block then the required block."""

    n_held: int
    n_required: int
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    sq_weights: list[np.ndarray] = field(default_factory=list)
    sq_biases: list[np.ndarray] = field(default_factory=list)

    @property
    def n_inputs(self) -> int:
        return self.n_held + self.n_required


def init_model(n_held: int, n_required: int, hidden=HIDDEN, seed: int = 0) -> ScoreModel:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, seeded."""
    rng = np.random.default_rng(seed)
    sizes = [n_held + n_required, *hidden, 1]
    weights, biases = [], []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / math.sqrt(max(fan_in, 1))
        weights.append(rng.uniform(-bound, bound, (fan_in, fan_out)))
        biases.append(rng.uniform(-bound, bound, fan_out))
    return ScoreModel(n_held, n_required, weights, biases,
                      [np.zeros_like(w) for w in weights], [np.zeros_like(b) for b in biases])


@dataclass
class Indicators:
    """Rows of 0/1 inputs as the places of their ones: row ``i`` has ``places[ends[i]:ends[i + 1]]``."""

    places: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.ends) - 1


def indicators(held: pd.Series, required: pd.Series, n_held: int) -> Indicators:
    """Inputs from the distinct term indices of each row; a null list counts as empty."""
    rows = [np.concatenate([np.asarray(() if h is None else h, dtype=np.int64),
                            np.asarray(() if r is None else r, dtype=np.int64) + n_held])
            for h, r in zip(held.to_numpy(), required.to_numpy())]
    ends = np.cumsum([0, *map(len, rows)])
    return Indicators(np.concatenate(rows) if rows else np.zeros(0, dtype=np.int64), ends)


def forward(model: ScoreModel, x: Indicators) -> np.ndarray:
    a = np.tile(model.biases[0], (len(x), 1))
    filled = np.flatnonzero(np.diff(x.ends))
    if len(filled):
        a[filled] += np.add.reduceat(model.weights[0][x.places], x.ends[filled], axis=0)
    for w, b in zip(model.weights[1:], model.biases[1:]):
        a = np.maximum(a, 0.0) @ w + b
    return a[:, 0]


def _views(flat: np.ndarray, shapes: list[tuple]) -> list[np.ndarray]:
    """``flat`` cut into arrays of the given shapes, without copying."""
    ends = np.cumsum([math.prod(shape) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)]


def train_rows(model: ScoreModel, x: Indicators, y: np.ndarray, lr: float = LEARNING_RATE) -> ScoreModel:
    """One pass of RMSprop on squared error, one row per update, in row order.

    An input of 0 moves none of its weights and only ages their mean squared gradients.  So an update
    touches the first layer at the row's own inputs, and makes up for the ageing since their last one.
    """
    first, first_sq = model.weights[0].copy(), model.sq_weights[0].copy()
    updates = np.zeros(len(first))  # how many updates first_sq has taken in, by input
    shapes = [p.shape for p in (*model.weights[1:], *model.biases)]
    other = np.concatenate([p.ravel() for p in (*model.weights[1:], *model.biases)])
    other_sq = np.concatenate([p.ravel() for p in (*model.sq_weights[1:], *model.sq_biases)])
    slope = np.zeros_like(other)
    layers = len(model.weights) - 1
    views, slopes = _views(other, shapes), _views(slope, shapes)
    ws, bs, slope_ws, slope_bs = views[:layers], views[layers:], slopes[:layers], slopes[layers:]
    for row in range(len(y)):
        own = x.places[x.ends[row]:x.ends[row + 1]]
        acts = [np.maximum(first[own].sum(axis=0) + bs[0], 0.0)]
        for i in range(layers):
            z = acts[i] @ ws[i] + bs[i + 1]
            acts.append(np.maximum(z, 0.0) if i < layers - 1 else z)
        err = acts[-1][0] - y[row]
        if not np.isfinite(err):
            raise FloatingPointError("training loss is NaN")
        grad = np.array([2.0 * err])
        for i in range(layers - 1, -1, -1):
            slope_ws[i][:] = np.outer(acts[i], grad)
            slope_bs[i + 1][:] = grad
            grad = (ws[i] @ grad) * (acts[i] > 0)
        slope_bs[0][:] = grad
        other_sq *= RMS_ALPHA
        other_sq += (1 - RMS_ALPHA) * slope * slope
        other -= lr * slope / (np.sqrt(other_sq) + RMS_EPS)
        mean_sq = first_sq[own] * (RMS_ALPHA ** (row + 1 - updates[own]))[:, None] + (1 - RMS_ALPHA) * grad * grad
        first[own] -= lr * grad / (np.sqrt(mean_sq) + RMS_EPS)
        first_sq[own], updates[own] = mean_sq, row + 1
    first_sq *= (RMS_ALPHA ** (len(y) - updates))[:, None]
    sq = _views(other_sq, shapes)
    return ScoreModel(model.n_held, model.n_required, [first, *ws], bs, [first_sq, *sq[:layers]], sq[layers:])


def _plain(model: ScoreModel) -> tuple:
    """The model as plain ints and NumPy arrays, for broadcasting."""
    return (model.n_held, model.n_required, model.weights, model.biases, model.sq_weights, model.sq_biases)


def _from_plain(plain: tuple) -> ScoreModel:
    return ScoreModel(*plain)


def _flatten(model: ScoreModel) -> np.ndarray:
    parts = [*model.weights, *model.biases, *model.sq_weights, *model.sq_biases]
    return np.concatenate([p.ravel() for p in parts])


def _unflatten(template: ScoreModel, flat: np.ndarray) -> ScoreModel:
    parts = [*template.weights, *template.biases, *template.sq_weights, *template.sq_biases]
    arrays, n = _views(flat, [p.shape for p in parts]), len(template.weights)
    return ScoreModel(template.n_held, template.n_required, arrays[:n], arrays[n:2 * n],
                      arrays[2 * n:3 * n], arrays[3 * n:])


def deal_shards(labelled: DataFrame, shards: int, tasks: int, seed: int) -> DataFrame:
    """The rows with their ``shard``, written once in ``tasks`` parts that hold whole shards in order."""
    keyed = labelled.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed).cast("long"), "resume_id"), F.lit(shards)))
    order = F.xxhash64(F.lit(seed + 1).cast("long"), "resume_id")
    return materialize(keyed.repartition(tasks, "shard").sortWithinPartitions("shard", order), "training-shards")


def _one_shard_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one shard after the other."""
    held = None
    for batch in batches:
        for shard, rows in batch.groupby("shard", sort=False):
            if held is not None and held["shard"].iat[0] == shard and len(held) < LONGEST_SHARD:
                held = pd.concat([held, rows])
                continue
            if held is not None:
                yield held
            held = rows
    if held is not None:
        yield held


# ``params`` holds the shard models, each times its training rows, added up; ``sums`` the squared errors
# and row counts of both splits.
PARTIAL_SUM = "part int, params binary, sums array<double>"


def _added_up(part: int, params: list[np.ndarray], sums: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "params": [sum(params).tobytes()], "sums": [sum(sums)]})


def merge_sums(partial: DataFrame, parts: int) -> DataFrame:
    """Add up the sums of ``parts`` tasks in a tree until at most ``FAN_IN`` rows are left."""

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _added_up(key[0], [np.frombuffer(p) for p in rows["params"]], list(rows["sums"]))

    while parts > FAN_IN:
        parts = math.ceil(parts / FAN_IN)
        partial = partial.groupBy(F.pmod("part", F.lit(parts)).alias("part")).applyInPandas(merged, PARTIAL_SUM)
    return partial


def train_epoch(spark: SparkSession, dealt: DataFrame, model: ScoreModel, tasks: int, seed: int,
                lr: float = LEARNING_RATE) -> tuple[ScoreModel, dict[str, float]]:
    """One epoch in one job: every shard first scores all its rows (train and test) with the
    broadcast model, then trains on its train rows; shard models are averaged by row count.

    Returns the averaged model and each split's mean squared error before the updates.
    """
    shared = spark.sparkContext.broadcast(_plain(model))

    def train_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = _from_plain(shared.value)
        params, sums = np.zeros_like(_flatten(start)), np.zeros(4)
        for rows in _one_shard_each(batches):
            order = np.random.default_rng([seed, int(rows["shard"].iat[0])]).permutation(len(rows))
            rows = rows.iloc[order]
            y = rows["label"].to_numpy(np.float64)
            errors = (forward(start, indicators(rows["held_indices"], rows["required_indices"], start.n_held)) - y) ** 2
            is_train = (rows["split"] == "train").to_numpy()
            own = rows[is_train]
            x = indicators(own["held_indices"], own["required_indices"], start.n_held)
            params += len(own) * _flatten(train_rows(start, x, y[is_train], lr))
            sums += [errors[is_train].sum(), len(own), errors[~is_train].sum(), len(rows) - len(own)]
        yield _added_up(TaskContext.get().partitionId(), [params], [sums])

    # Files of any number and size are read by at most ``tasks`` tasks.
    rows = merge_sums(dealt.coalesce(tasks).mapInPandas(train_part, PARTIAL_SUM), tasks).collect()
    shared.unpersist()
    train_sse, n_train, test_sse, n_test = np.sum([r["sums"] for r in rows], axis=0) if rows else np.zeros(4)
    mse = {split: sse / n for split, sse, n in (("train", train_sse, n_train), ("test", test_sse, n_test)) if n}
    if not n_train:
        return model, mse
    flat = sum(np.frombuffer(r["params"]) for r in rows) / n_train
    if not np.all(np.isfinite(flat)):
        raise FloatingPointError("training produced NaN weights")
    return _unflatten(model, flat), mse


def predictions(spark: SparkSession, features: DataFrame, model: ScoreModel) -> DataFrame:
    """Add ``predicted_score``: the model's output for each row's indicators (not clamped)."""
    shared = spark.sparkContext.broadcast(_plain(model))
    schema = T.StructType(features.schema.fields + [T.StructField("predicted_score", T.DoubleType())])

    def score(batches):
        m = _from_plain(shared.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS_PER_SHARD):
                rows = batch.iloc[at:at + ROWS_PER_SHARD]
                x = indicators(rows["held_indices"], rows["required_indices"], m.n_held)
                # The last bits of a matrix product depend on the batch; equal rows must score equally.
                yield rows.assign(predicted_score=np.round(forward(m, x), 9))

    return features.mapInPandas(score, schema)


def split_mse(spark: SparkSession, labelled: DataFrame, model: ScoreModel) -> dict[str, float]:
    """Mean squared error per split of the current model."""
    scored = predictions(spark, labelled, model)
    rows = scored.groupBy("split").agg(
        F.avg((F.col("predicted_score") - F.col("label")) ** 2).alias("mse")).collect()
    return {r["split"]: r["mse"] for r in rows}


def fit(spark: SparkSession, labelled: DataFrame, n_held: int, n_required: int, epochs: int = EPOCHS,
        seed: int = 0, lr: float = LEARNING_RATE, rows_per_shard: int = ROWS_PER_SHARD):
    """Train on the 'train' rows of ``labelled``; return the model and the loss table rows.

    The loss rows hold each split's MSE before every epoch's updates (epoch ``epochs`` is the
    final model).
    """
    n_train = labelled.filter(F.col("split") == "train").count()
    shards = max(1, math.ceil(n_train / rows_per_shard))
    tasks = min(shards, spark.sparkContext.defaultParallelism)
    dealt = deal_shards(labelled, shards, tasks, seed)
    model = init_model(n_held, n_required, seed=seed)
    losses = []

    def record(epoch: int, mse: dict[str, float]) -> None:
        for split_name, value in sorted(mse.items()):
            if value is None or not math.isfinite(value):
                raise FloatingPointError(f"{split_name} loss is NaN at epoch {epoch}")
            losses.append((epoch, split_name, float(value)))

    for epoch in range(epochs):
        model, mse = train_epoch(spark, dealt, model, tasks, seed + epoch, lr)
        record(epoch, mse)
    record(epochs, split_mse(spark, dealt, model))
    return model, losses


MODEL_SCHEMA = T.StructType([
    T.StructField("layer", T.IntegerType()),
    T.StructField("n_in", T.IntegerType()),
    T.StructField("n_out", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("n_held", T.IntegerType()),
    T.StructField("n_required", T.IntegerType()),
])


def save_model(spark: SparkSession, model: ScoreModel, path: str) -> None:
    rows = [(i, int(w.shape[0]), int(w.shape[1]), w.ravel().tolist(), b.tolist(), model.n_held, model.n_required)
            for i, (w, b) in enumerate(zip(model.weights, model.biases))]
    spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ScoreModel:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["layer"])
    weights = [np.asarray(r["weights"]).reshape(r["n_in"], r["n_out"]) for r in rows]
    biases = [np.asarray(r["bias"]) for r in rows]
    return ScoreModel(rows[0]["n_held"], rows[0]["n_required"], weights, biases,
                      [np.zeros_like(w) for w in weights], [np.zeros_like(b) for b in biases])
