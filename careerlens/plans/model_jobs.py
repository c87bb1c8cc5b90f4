"""Score-model jobs: vocabularies, features, the split, training and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.ml import features, regressor
from careerlens.plans.conversion_jobs import convert_resume_rows
from careerlens.sources.tables import read_table
from careerlens.workspace import new_run_dir

SPLIT_SEED = 0


def _resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resumes")


def skill_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.skill_vocabulary(_resumes(spark, data_dir))


def resume_features(resumes: DataFrame, run_dir: str) -> tuple[DataFrame, int, int]:
    """Vocabulary and multi-hot features of all résumés, written once; returns sizes too."""
    spark = resumes.sparkSession
    vocab_path = f"{run_dir}/vocabulary"
    features.skill_vocabulary(resumes).write.parquet(vocab_path)
    vocab = spark.read.parquet(vocab_path)
    feats_path = f"{run_dir}/features"
    features.multi_hot_features(resumes, vocab).write.parquet(feats_path)
    n_held, n_required = features.vocabulary_sizes(vocab)
    return spark.read.parquet(feats_path), n_held, n_required


def multi_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    resumes = _resumes(spark, data_dir)
    vocab = features.skill_vocabulary(resumes)
    return features.multi_hot_features(resumes, vocab)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _resumes(spark, data_dir).filter(F.col("matched_score").isNotNull())
    return features.split_train_test(labelled, seed=SPLIT_SEED).select("resume_id", "split")


def train_score_model(resumes: DataFrame, run_dir: str, seed: int = SPLIT_SEED) -> tuple[str, DataFrame]:
    """Fit the regressor, save it and its loss table; return the model path and the losses."""
    spark = resumes.sparkSession
    feats, n_held, n_required = resume_features(resumes, run_dir)
    labelled = features.split_train_test(feats.filter(F.col("label").isNotNull()), seed=seed)
    model, losses = regressor.fit(spark, labelled, n_held, n_required, seed=seed)
    model_path = f"{run_dir}/model"
    regressor.save_model(spark, model, model_path)
    loss_path = f"{run_dir}/losses"
    spark.createDataFrame(losses, "epoch int, split string, mse double").write.parquet(loss_path)
    return model_path, spark.read.parquet(loss_path)


def fit_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    _, losses = train_score_model(_resumes(spark, data_dir), new_run_dir(spark, "fit-model"))
    return losses


def predict_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, load it back, and predict every résumé's score."""
    run_dir = new_run_dir(spark, "predict")
    model_path, _ = train_score_model(_resumes(spark, data_dir), run_dir)
    model = regressor.load_model(spark, model_path)
    feats = spark.read.parquet(f"{run_dir}/features")
    return regressor.predictions(spark, feats, model).select("resume_id", "predicted_score")


def score_resumes(records: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_score`` to résumés (resume_id, skills, skills_required, matched_score).

    Model and vocabularies are those that :func:`train_score_model` saved in ``model_dir``; terms
    that they lack are ignored.
    """
    spark = records.sparkSession
    feats = features.multi_hot_features(records, spark.read.parquet(f"{model_dir}/vocabulary"))
    scored = regressor.predictions(spark, feats, regressor.load_model(spark, f"{model_dir}/model"))
    return records.join(scored.select("resume_id", "predicted_score"), "resume_id")


def score_new_resumes(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the raw résumé rows with the model saved in ``model_dir``; without one, fit it first."""
    run_dir = new_run_dir(spark, "score-new")
    if model_dir is None:
        model_dir = f"{run_dir}/fitted"
        train_score_model(_resumes(spark, data_dir), model_dir)
    records = convert_resume_rows(read_table(spark, data_dir, "resume_rows"), run_dir)
    path = f"{run_dir}/predictions"
    score_resumes(records, model_dir).select("skills", "skills_required", "matched_score", "predicted_score") \
        .write.parquet(path)
    return spark.read.parquet(path)
