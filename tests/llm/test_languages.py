"""Language identification on held-out texts and odd ones.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from careerlens.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "sen"], "bb": ["strö", "ung", "lich", "ver"], "cc": ["語", "日本", "を", "見る"]}


def _text(rng: random.Random, lang: str) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(1, 60)))


def test_trigrams_depend_on_letters_and_their_order():
    found = languages.trigrams(pa.array(["Ab, ab", "ba", "", "42!"]))
    vectors = found.bundles(np.arange(4), 4)
    assert found.has_letter.tolist() == [True, True, False, False]
    ends, a, b = languages.letter_vectors(np.array([0, ord("a"), ord("b")]))
    want = np.roll(ends, 2) * np.roll(a, 1) * b + np.roll(a, 2) * np.roll(b, 1) * ends
    assert (vectors[0] == 2 * want).all() and not vectors[2:].any()
    assert abs(np.dot(vectors[0], vectors[1])) < 0.1 * np.linalg.norm(vectors[0]) * np.linalg.norm(vectors[1])


def test_languages_of_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(languages, "_CHUNK_TRIGRAMS", 16)
    monkeypatch.setattr(languages, "_CHUNK_ROWS", 50)
    rng, rows = random.Random(1), []
    for k in range(600):
        lang = rng.choices(list(SYLLABLES), weights=[8, 1, 1])[0]
        rows.append((k, _text(rng, lang), lang, "x"))
    odd = [(900, None, "aa", "x"), (901, "", "aa", "x"), (902, "12 !? ́", "bb", "x"), (903, "kalo", None, "x"),
           (904, "lo " * 200_000, None, "x"), (None, "ungung", None, "x"), (5, rows[5][1], None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string").repartition(3)
    held_out = languages.held_out(F.col("doc_id"))
    prototypes = languages.learn_prototypes(docs.filter(~held_out))
    assert list(prototypes) == list(SYLLABLES)
    found = languages.identify_languages(docs, prototypes).withColumn("held_out", held_out).collect()
    assert len(found) == len(docs.collect()) and all(0 <= row.score <= 1 for row in found)
    named = {row.doc_id: row for row in found}
    tested = [named[k].lang_pred == lang for k, _, lang, _ in rows if named[k].held_out]
    assert len(tested) > 100 and np.mean(tested) > 0.99
    assert [(named[k].lang_pred, named[k].score) for k in (900, 901, 902)] == [("und", 0.0)] * 3
    assert [named[k].lang_pred for k in (903, 904, None)] == ["aa", "aa", "bb"]


def test_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "kalo", None)], "doc_id long, text string, lang string")
    assert languages.learn_prototypes(docs) == {}
    assert [tuple(row) for row in languages.identify_languages(docs, {}).collect()] == [(1, "und", 0.0)]
    assert languages.identify_languages(docs.filter("false"), {"aa": np.ones(languages.DIMENSIONS)}).count() == 0
