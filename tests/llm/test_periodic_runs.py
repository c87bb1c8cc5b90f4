"""Periodic runs against a plain search over all periods.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from careerlens.llm import periodic_runs


def _runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)  # smaller periods come first
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _text(rng: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randint(0, 6)):
        phrase = rng.choices(range(rng.choice([1, 2, 3, 50])), k=rng.randint(1, 20))
        if rng.random() < 0.3:  # repeats within repeats
            phrase = phrase[:3] * rng.randint(2, 7) + phrase[3:]
        words += (phrase * rng.randint(1, 12))[:rng.randint(1, 300)]
    return words


def test_transform_gives_exact_convolutions():
    rng = np.random.default_rng(1)
    for size in (1, 2, 8, 64):
        a, b = rng.integers(0, periodic_runs._PRIME, (2, 3, size)).astype(np.uint64)
        product = periodic_runs.transform(periodic_runs.transform(a) * periodic_runs.transform(b) % periodic_runs._P, inverse=True)
        for k in range(3):
            want = [sum(int(a[k, i]) * int(b[k, (j - i) % size]) for i in range(size)) % periodic_runs._PRIME for j in range(size)]
            assert product[k].tolist() == want


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(2)
    for _ in range(400):
        words = _text(rng)
        codes = np.array([100, *(w + 1 for w in words), 101])
        assert [(a - 1, b, c) for a, b, c in periodic_runs.find_runs(codes).tolist()] == _runs(words), words


def test_collapsed_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a a a a a a", "ab " * 5_000, "A a A a A a A a", "x y " * 6 + "日本 " * 7, "b " * 5]
    texts += [" ".join(f"w{w}" for w in _text(rng)) + rng.choice(["", "\n"]) for _ in range(120)]
    rows = [(k, text, "r", 1) for k, text in enumerate(texts)] + [(3, texts[3], "r", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = _runs(words)
        lost = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in lost)
    assert periodic_runs.collapse_runs(docs.filter("false")).count() == 0
