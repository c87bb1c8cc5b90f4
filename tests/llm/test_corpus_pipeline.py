"""The stages of the corpus pipeline, each on documents made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def _docs(spark, texts):
    rows = [(i, text, len(text or ""), f"u{i}", "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars int, `meta.url` string, pii_spans string")


def _words(start, n):
    return " ".join(f"word{i}" for i in range(start, start + n))


def test_redaction_keeps_all_columns_whatever_their_names(spark, data_dir):
    # Made-up address and host.
    docs = _docs(spark, ["mail jo@example.org or 10.0.0.1", None, "", "clean"])
    got = pipeline.redact_personal_data(spark, docs, data_dir)
    assert got.columns == docs.columns and got.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    rows = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    assert rows[0] == ("mail <email> or <ip>", 20, "u0", "kept")
    assert rows[1][0] in (None, "") and rows[2] == ("", 0, "u2", "kept") and rows[3] == ("clean", 5, "u3", "kept")


def test_one_document_of_each_group_stays(spark, data_dir):
    docs = _docs(spark, [_words(0, 90), _words(0, 90), _words(0, 90) + " more", _words(500, 90), None, ""])
    got = pipeline.keep_one_of_each_group(spark, docs, data_dir)
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [0, 3, 4, 5]


def test_documents_with_benchmark_items_go(spark, data_dir):
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    item = max((r.text for r in benchmark.select("text").collect() if r.text), key=len)
    docs = _docs(spark, [f"{_words(0, 40)} {item} {_words(60, 40)}", _words(100, 90), None, ""])
    got = pipeline.drop_benchmark_leaks(spark, docs, data_dir)
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [1, 2, 3]


def test_packing_places_every_document_once(spark, data_dir):
    docs = _docs(spark, [_words(0, 900), "short", None, ""])
    rows = pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 3}
    assert all(r.offset + r.length <= pipeline.SEQUENCE_TOKENS for r in rows)
