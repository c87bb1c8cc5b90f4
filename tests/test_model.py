"""Score model: vocabularies, features, split, and the trainer's numerics and quality."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from careerlens.ml import features, regressor


def _resumes(spark, rows):
    return spark.createDataFrame(rows, "resume_id long, skills array<string>, skills_required string, matched_score double")


def test_vocabularies_and_indicators(spark):
    resumes = _resumes(spark, [(1, ["SQL", "Go"], "Go\nExcel\n", 0.5), (2, None, None, None),
                               (3, ["Go", "Go", "R"], "Excel", 0.7)])
    vocab = features.skill_vocabulary(resumes)
    got = {(r.kind, r.term): r.term_index for r in vocab.collect()}
    assert got == {("held", "SQL"): 0, ("held", "Go"): 1, ("held", "R"): 2,
                   ("required", "Go"): 0, ("required", "Excel"): 1}
    feats = {r.resume_id: r for r in features.multi_hot_features(resumes, vocab).collect()}

    def bits(r):
        x = regressor.indicators(pd.Series([r.held_indices]), pd.Series([r.required_indices]), 3)
        return "".join(str(int(i in x.places)) for i in range(5))

    assert [bits(feats[i]) for i in (1, 2, 3)] == ["11011", "00000", "01101"]
    assert feats[2].label is None


def test_vocabulary_is_numbered_without_python(spark):
    rows = [(i, [f"s{i % 700}", f"t{i % 11}"], f"r{i % 300}\nx", None) for i in range(2000)]
    resumes = _resumes(spark, rows).repartition(9)
    vocab = features.skill_vocabulary(resumes)
    assert "Python" not in vocab._jdf.queryExecution().toString()
    assert "ExistingRDD" not in vocab._jdf.queryExecution().toString()
    held, required = {}, {}
    for _, skills, lines, _ in rows:
        for known, terms in ((held, skills), (required, lines.split("\n"))):
            for term in terms:
                known.setdefault(term, len(known))
    got = {(r.kind, r.term): r.term_index for r in vocab.collect()}
    assert got == {("held", t): i for t, i in held.items()} | {("required", t): i for t, i in required.items()}


def test_split_is_repeatable_and_about_a_quarter(spark):
    df = spark.range(20000).withColumnRenamed("id", "resume_id")
    one = features.split_train_test(df, seed=3).repartition(7)
    two = features.split_train_test(df.repartition(3), seed=3)
    assert one.join(two, ["resume_id", "split"]).count() == 20000
    share = one.filter(F.col("split") == "test").count() / 20000
    assert abs(share - 0.25) <= 3 * (0.1875 / 20000) ** 0.5


def test_gradients_match_finite_differences():
    model = regressor.init_model(3, 2, seed=1)
    x = regressor.indicators(pd.Series([[0, 2]]), pd.Series([[1]]), 3)
    y = np.array([0.9])
    lr = 1e-6
    stepped = regressor.train_rows(model, x, y, lr)
    # RMSprop's first step moves each weight by about lr * sign(gradient) where the gradient is non-zero.
    w0, w1 = model.weights[-1], stepped.weights[-1]
    eps = 1e-6
    for j in range(w0.shape[0]):
        bumped = regressor.ScoreModel(3, 2, [w.copy() for w in model.weights], model.biases)
        bumped.weights[-1][j, 0] += eps
        loss = lambda m: (regressor.forward(m, x)[0] - y[0]) ** 2
        numeric = (loss(bumped) - loss(model)) / eps
        if abs(numeric) > 1e-3:
            assert np.sign(w0[j, 0] - w1[j, 0]) == np.sign(numeric)


def _dense_training(model, x, y, lr):
    """RMSprop as its formulas say, over whole weight matrices."""
    ws, bs = [w.copy() for w in model.weights], [b.copy() for b in model.biases]
    vw, vb = [v.copy() for v in model.sq_weights], [v.copy() for v in model.sq_biases]
    for row, label in zip(x, y):
        acts = [row]
        for i, (w, b) in enumerate(zip(ws, bs)):
            z = acts[-1] @ w + b
            acts.append(np.maximum(z, 0) if i < len(ws) - 1 else z)
        grad = 2 * (acts[-1] - label)
        for i in reversed(range(len(ws))):
            gw, gb = np.outer(acts[i], grad), grad
            grad = (ws[i] @ grad) * (acts[i] > 0)
            for p, v, g in ((ws[i], vw[i], gw), (bs[i], vb[i], gb)):
                v[:] = 0.99 * v + 0.01 * g * g
                p -= lr * g / (np.sqrt(v) + 1e-8)
    return [*ws, *bs, *vw, *vb]


def test_sparse_training_equals_dense_training():
    rng = np.random.default_rng(5)
    held = [sorted(set(rng.integers(0, 9, n).tolist())) for n in rng.integers(0, 5, 60)]
    required = [sorted(set(rng.integers(0, 4, n).tolist())) for n in rng.integers(0, 3, 60)]
    dense = np.array([[float(i in h) for i in range(9)] + [float(i in r) for i in range(4)]
                      for h, r in zip(held, required)])
    y = rng.uniform(size=60)
    model = regressor.init_model(9, 4, seed=2)
    x = regressor.indicators(pd.Series(held), pd.Series(required), 9)
    for _ in range(2):  # the second pass starts from filled gradient means
        want = _dense_training(model, dense, y, 0.01)
        model = regressor.train_rows(model, x, y, 0.01)
        got = [*model.weights, *model.biases, *model.sq_weights, *model.sq_biases]
        assert all(np.allclose(g, w, rtol=1e-6, atol=1e-10) for g, w in zip(got, want))
    a = dense
    for i, (w, b) in enumerate(zip(model.weights, model.biases)):
        a = (np.maximum(a, 0) if i else a) @ w + b
    assert np.allclose(regressor.forward(model, x), a[:, 0])


def test_sums_of_many_tasks_merge_to_few_rows(spark):
    parts = [(i, np.array([i, 1.0]).tobytes(), [float(i), 0.0, 1.0, 2.0]) for i in range(70)]
    rows = regressor.merge_sums(spark.createDataFrame(parts, regressor.PARTIAL_SUM), 70).collect()
    assert len(rows) == 3
    assert sum(np.frombuffer(r.params) for r in rows).tolist() == [2415.0, 70.0]
    assert np.sum([r.sums for r in rows], axis=0).tolist() == [2415.0, 0.0, 70.0, 140.0]


def test_an_epoch_is_the_same_for_any_number_of_tasks(spark):
    rows = [(i, [i % 5], [i % 3], 0.5, "train" if i % 4 else "test") for i in range(3000)]
    labelled = spark.createDataFrame(rows, "resume_id long, held_indices array<int>, required_indices array<int>, "
                                     "label double, split string")
    model = regressor.init_model(5, 3)
    dealt = regressor.deal_shards(labelled, shards=40, tasks=3, seed=0)
    assert dealt.count() == 3000
    _, few = regressor.train_epoch(spark, dealt, model, 3, seed=1)
    _, one = regressor.train_epoch(spark, dealt, model, 1, seed=1)
    assert np.isclose(few["train"], one["train"]) and np.isclose(few["test"], one["test"])


def test_learns_a_planted_target(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(1200):
        held = sorted(set(rng.integers(0, 6, 3).tolist()))
        req = sorted(set(rng.integers(0, 6, 2).tolist()))
        label = 0.3 + 0.2 * len(set(held) & set(req))
        rows.append((i, held, req, label))
    df = spark.createDataFrame(rows, "resume_id long, held_indices array<int>, required_indices array<int>, label double")
    labelled = features.split_train_test(df, seed=0).cache()
    model, losses = regressor.fit(spark, labelled, 6, 6, epochs=10, seed=0)
    mean = labelled.filter("split = 'train'").agg(F.avg("label")).first()[0]
    base = labelled.filter("split = 'test'").agg(F.avg((F.col("label") - mean) ** 2)).first()[0]
    final = {s: v for e, s, v in losses if e == 10}
    first = {s: v for e, s, v in losses if e == 0}
    assert final["test"] <= 0.8 * base
    assert final["train"] < first["train"]
    assert sorted({e for e, _, _ in losses}) == list(range(11))


def test_predictions_beat_the_mean_on_held_out_resumes(spark, data_root):
    from careerlens.plans import model_jobs

    data_dir = f"{data_root}/sf0.1"
    preds = model_jobs.predict_score(spark, data_dir)
    resumes = spark.read.parquet(f"{data_dir}/resumes.parquet")
    split = model_jobs.split_train_test(spark, data_dir)
    joined = preds.join(split, "resume_id").join(resumes.select("resume_id", "matched_score"), "resume_id")
    mean = joined.filter("split = 'train'").agg(F.avg("matched_score")).first()[0]
    test = joined.filter("split = 'test'")
    mse = test.agg(F.avg((F.col("predicted_score") - F.col("matched_score")) ** 2)).first()[0]
    base = test.agg(F.avg((F.col("matched_score") - F.lit(mean)) ** 2)).first()[0]
    assert preds.count() == resumes.count()
    assert mse <= 0.8 * base
