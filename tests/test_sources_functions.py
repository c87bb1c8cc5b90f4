"""File readers, column cleaning, the native cosine and the pluggable encoder."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from careerlens.functions.encoders import embed_columns, model_encoder
from careerlens.functions.vectors import cosine_similarity
from careerlens.sources import csv_exports, files


def test_csv_reader_keeps_repeated_headers_and_multiline_cells(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(',name,responsibilities,responsibilities\n0,"a\nb",N/A,"x, y"\n1,c,,z\n', encoding="utf-8")
    df = files.read_csv_table(spark, str(path))
    assert df.columns == ["Unnamed: 0", "name", "responsibilities", "responsibilities.1"]
    rows = sorted(df.collect(), key=lambda r: r["Unnamed: 0"])
    assert rows[0]["name"] == "a\nb" and rows[0]["responsibilities"] is None
    assert rows[0]["responsibilities.1"] == "x, y" and rows[1]["responsibilities"] is None


def test_unique_headers():
    assert files.unique_headers(["", "x", "x", "x.1", "x"]) == ["Unnamed: 0", "x", "x.1", "x.1.1", "x.2"]


def test_column_cleaning_and_numbers(spark):
    df = spark.createDataFrame([("1", float("nan"), "x")], "`﻿job_position_name` string, score double, `responsibilities.1` string")
    cleaned = csv_exports.clean_column_names(df)
    assert cleaned.columns == ["job_position_name", "score", "responsibilities_1"]
    assert csv_exports.nan_to_null(cleaned).first().score is None
    assert csv_exports.coerce_numeric(cleaned, {"job_position_name": "long"}).first().job_position_name == 1


def test_native_cosine(spark):
    df = spark.createDataFrame([([1.0, 0.0], [3.0, 4.0]), ([0.0, 0.0], [1.0, 1.0]), ([1.0], [1.0, 2.0]),
                                (None, [1.0]), ([1.0, None], [1.0, 1.0])], "a array<double>, b array<double>")
    got = [r.c for r in df.select(cosine_similarity(F.col("a"), F.col("b")).alias("c")).collect()]
    assert math.isclose(got[0], 0.6) and got[1:] == [0.0, 0.0, 0.0, 0.0]


def test_model_encoder_batches_and_skips_blanks(spark):
    # a made-up stand-in for a real text model: vector of (length, count of 'a')
    def load():
        return lambda texts: np.array([[len(t), t.count("a")] for t in texts])

    df = spark.createDataFrame([("banana",), ("  ",), (None,)], "t string")
    out = embed_columns(df, {"v": "t"}, model_encoder(load, dim=2)).collect()
    assert [list(r.v) for r in out] == [[6.0, 3.0], [0.0, 0.0], [0.0, 0.0]]
