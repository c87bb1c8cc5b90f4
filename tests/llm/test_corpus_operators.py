"""Each corpus operator against a plain reading of its definition, on small rows with odd ones among them.

All texts, addresses, card numbers and tokens here are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careerlens.llm import (
    decontamination,
    near_duplicates,
    packing,
    passages,
    personal_data,
    phrase_automata,
    quality,
    suffix_arrays,
    token_counts,
    token_files,
    vector_search,
)
from careerlens.llm.tokens import tokenizer_path
from careerlens.workspace import new_run_dir

SCHEMA = "doc_id long, text string, digest string, part int, frame string"
WORDS = [f"{a}{b}" for a in ("ba", "né", "Ko", "tu", "ri") for b in ("", "la", "mo", "xi", "den", "s.")]


def _texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base = [rng.choices(WORDS, k=n) for n in (3, 40, 130, 260)]
    out: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "Wher. " * 80, 6: "a" * 700,
                                  7: "x  y\n\n z <|endoftext|> 日本 語 é", 8: "long " + "é" * 20_000}
    for k in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 3, 9])):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        out[10 + k] = " ".join(rng.choices(WORDS, k=rng.choice([0, 30])) + words)
    return out


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "d", 1, "f") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_token_counts_encode_only_what_is_new(spark, docs, empty, texts):
    cache = token_counts.TokenCountCache(spark, new_run_dir(spark, "test"), tokenizer_path("byte_bpe_50k.json"))
    for run in ("first", "second"):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, cache, run).collect()}
        assert got == {i: (len((t or "").encode()), len(_ids("byte_bpe_50k.json", t))) for i, t in texts.items()}
        assert cache.read().count() == len({t or "" for t in texts.values()})
    assert token_counts.count_tokens(empty, cache, "none").count() == 0
    new = spark.createDataFrame([(1, "new text"), (2, "one")], "doc_id long, text string")
    assert {r.doc_id for r in token_counts.count_tokens(new, cache, "first").collect()} == {1, 2}


def test_token_files_round_trip(spark, docs, empty, texts):
    folder, at = new_run_dir(spark, "test"), 0
    token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json"), folder, end_id=2)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    for i in sorted(texts):
        ids = [*_ids("word_bpe_49k.json", texts[i]), 2]
        assert (rows[i].start, rows[i].n_tokens) == (at, len(ids))
        assert np.frombuffer(bytes(rows[i].ids), "<u4").tolist() == ids
        at += len(ids)
    assert token_files.read_token_files(spark, folder, [4, 12]).count() == 2
    token_files.write_token_files(empty, tokenizer_path("word_bpe_49k.json"), folder + "-empty", end_id=2)
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


def test_packing_places_every_token_once(docs, empty, texts):
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=128).collect()
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 128
    for i, text in texts.items():
        ids, own = [*_ids("byte_bpe_50k.json", text), 0], sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in own) == np.array(ids, "<u4").tobytes()
        assert [r.ids_crc32 for r in own] == [zlib.crc32(bytes(r.ids)) for r in own]
        assert all(r.length == 128 for r in own[1:])
    assert len(filled) <= 1.05 * sum(filled.values()) / 128 + 1
    assert packing.pack_documents(empty, tokenizer_path("byte_bpe_50k.json"), 0).count() == 0


def test_slots_follow_best_fit():
    assert packing.plan_slots({6: 1, 5: 1, 4: 1, 3: 2}, 10) == [
        (6, 0, 0, 0, 0, 1), (5, 0, 0, 1, 0, 2), (4, 0, 0, 0, 6, 1), (3, 0, 0, 1, 5, 1), (3, 1, 1, 2, 0, 3)]


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, empty):
    texts = {1: "a@b.c_d@e.f x a@b é😀 c@d.ef", 2: "1.2.3.4.5.6.7.8 001.2.3.0255 999.1.1.1 10.0.0.1 0.0.0.0 00.256.0.1", 3: None, 4: "1.1.1.1 " * 500,
             5: "+1+12 345 678 90 +1 (2)3.4-5 678901) +", 6: "card 4111 1111-1111 1111 and 4111111111111112",
             7: "iban GB82 WEST 1234 5698 7654 32, GB82 WEST 1234 5698 7654 33", 8: "9" * 50_000 + "a." * 20_000,
             9: 'token = "abe29cfcdae4f03e1e339fcaa4c5bb6c83baff71"', 10: "see abe29cfcdae4f03e1e339fcaa4c5bb6c83baff71"}
    found = personal_data.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.select("*", personal_data.redact(F.col("text"), F.col("pii_spans")).alias("clean")).collect()}
    for i in (1, 2, 3, 4, 5):
        for kind, (pattern, valid) in BASE.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, texts[i] or "") if valid(m[0])]
            assert [(s.start, s.end) for s in rows[i].pii_spans if s.kind == kind] == want
    assert rows[6].clean == "card <card> and 4111111111111112"
    assert rows[7].clean == "iban <account>, GB82 WEST 1234 5698 7654 33"
    assert rows[8].pii_spans == [] and rows[3].clean is None
    assert rows[9].clean == 'token = "<secret>"' and rows[10].pii_spans == []
    assert personal_data.find_personal_data(empty).count() == 0


def _bound_solver(monkeypatch, module, name: str, size: int) -> None:
    """Lower what a solver may get at once to ``size`` bytes, and fail if it gets more."""
    unit = getattr(module, name)

    def earlier(contents, ranks):
        assert sum(content.nbytes for content in contents) <= size
        return unit.earlier(contents, ranks)

    monkeypatch.setattr(passages, "_SOLVE_BYTES", size)
    monkeypatch.setattr(module, name, dataclasses.replace(unit, earlier=earlier))


@pytest.mark.parametrize("solve_bytes", [1 << 20, 1_000])
def test_repeated_strings(docs, empty, texts, monkeypatch, solve_bytes):
    _bound_solver(monkeypatch, suffix_arrays, "BYTES", solve_bytes)
    seen: set[bytes] = set()
    rows = {r.doc_id: r for r in suffix_arrays.remove_repeated_strings(docs).collect()}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        lost = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                lost[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, gone in zip(data, lost) if not gone)
        assert tuple(rows[i])[1:] == (len(data), sum(lost), len(re.findall(b"\1+", lost)), kept), i
    assert suffix_arrays.remove_repeated_strings(empty).count() == 0


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)), 0).astype(np.uint16)
        assert suffix_arrays.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())


@pytest.mark.parametrize("solve_bytes", [1 << 20, 1_000])
def test_repeated_passages(docs, empty, texts, monkeypatch, solve_bytes):
    _bound_solver(monkeypatch, phrase_automata, "WORDS", solve_bytes)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    rows = {r.doc_id: r for r in phrase_automata.remove_repeated_passages(docs).collect()}
    for i, own in words.items():
        lost = {j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(w for j, w in enumerate(own) if j not in lost)
        assert tuple(rows[i])[1:] == (len(own), len(lost), kept), i
    assert phrase_automata.remove_repeated_passages(empty).count() == 0


def test_passages_that_differ_in_one_word_both_stay(spark):
    rest = " ".join(f"w{k}" for k in range(49))
    texts = {k: f"{rest} {word} {rest}" for k, word in enumerate(["ID-30010", "ID-55647", *(f"ID-{n}" for n in range(300))])}
    docs = spark.createDataFrame([*texts.items(), (900, texts[1])], "doc_id long, text string")
    found = {row.doc_id: row.n_removed for row in phrase_automata.remove_repeated_passages(docs).collect()}
    assert found == dict.fromkeys(texts, 0) | {900: 99}


def _components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[i] = set(runs)
    root = {i: i for i in texts}
    for _ in texts:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("block_docs", [100, 4])
def test_near_duplicates(docs, empty, texts, monkeypatch, block_docs):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)
    rows = near_duplicates.near_duplicate_groups(docs, 3, 85).collect()
    want = _components(texts, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert len({component for _, component in want.values()}) < len(texts) - 10
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_leaks_are_found_after_edits(spark, empty):
    rng, words = random.Random(3), [f"w{k}" for k in range(2_000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(10, 60)))) for k in range(40)]
    rows, leaks = [(900, None), (901, ""), (902, "w1 " * 300), (903, " ".join(rng.choices(words, k=900)))], {}
    for k in range(200):
        item, text = rng.choice(items)
        own = text.split()
        edits = rng.randint(0, len(own) // 5)
        for _ in range(edits):
            at = rng.randrange(len(own))
            own[at:at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
        rows.append((k, " ".join(rng.choices(words, k=50) + own + rng.choices(words, k=50))))
        leaks[k] = item, edits
    held = spark.createDataFrame(items + [(None, "x " * 20), (99, None), (98, "w1 w2")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), held).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, item) for k, (item, _) in leaks.items()}
    assert all(r.n_edits <= leaks[r.doc_id][1] for r in found)
    assert decontamination.find_leaks(empty, held).count() == 0


def test_leaks_with_missing_words_may_end_a_text(spark):
    rng, words = random.Random(6), [f"w{k}" for k in range(2_000)]
    items = [(k, " ".join(rng.choices(words, k=10 + k))) for k in range(40)]
    rows = []
    for k, item in items:
        own = item.split()
        for _ in range(len(own) // 5):
            del own[rng.randrange(len(own))]
        rows += [(k, " ".join(own)), (100 + k, " ".join(rng.choices(words, k=50) + own))]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(doc_id, doc_id % 100) for doc_id, _ in rows}


def test_leaks_may_repeat_one_word(spark):
    words = [f"w{k}" for k in range(8)]
    items = [(1, " ".join(words[:4] + ["0"] * 12 + words[4:])), (2, "7 " * 15)]
    around = " ".join(f"v{k}" for k in range(30))
    rows = [(1, f"{around} {items[0][1]} {around}"), (2, f"{around} {'7 ' * 3_000} {around}"), (3, f"{around} {'0 ' * 3_000}"),
            (4, f"{around} {items[0][1].replace('w1', 'x').replace('w6', 'y')} {around}")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_edits) for r in found} == {(1, 1, 0), (2, 2, 0), (4, 1, 2)}


def test_short_items_leak_as_exact_copies(spark):
    items = [(1, "What is Two plus two"), (2, "plus"), (3, "what is two plus two"), (4, " ")]
    rows = [(1, "so what is two\nplus two plus"), (2, "what is two plus"), (3, "two"), (4, ""), (5, "what is one plus two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0, 6), (1, 2, 0, 5), (1, 3, 0, 6), (2, 2, 0, 4), (5, 2, 0, 4)]


def test_vector_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 10)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (300, 6)).astype(float) / 8
    points[40:140] = points[40]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(1000, None), (1020, [1.0, None]), (1040, [float("nan")] * 6), (1060, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.scaled(F.col("embedding"), 64).alias("vector"))
    found = vector_search.top_products(table, table.filter("vec_id % 20 = 0"), 7).collect()
    whole = np.floor(points * 64).astype(int)
    want = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:7]
        want |= {(q, rank, int(k), int(scores[k])) for rank, k in enumerate(order, start=1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert vector_search.top_products(table.filter("false"), table, 7).count() == 0


def test_quality_on_held_out_documents(spark, empty):
    rng, rows, labels = random.Random(4), [(9_000, None), (9_001, "")], [(9_000, 1), (None, 0), (9_001, None)]
    for k in range(600):
        good = rng.random() < 0.7
        words = rng.choices(WORDS, k=rng.randint(5, 80))
        rows.append((k, " ".join(w if good or rng.random() < 0.5 else w + "$$" for w in words)))
        labels.append((k, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    scores = {r.doc_id: r for r in quality.score_quality(docs, known).collect()}
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores.values())
    tested = [(scores[k].score >= 0.5) == bool(label) for k, label in labels[3:] if scores[k].held_out]
    assert len(tested) > 80 and np.mean(tested) > 0.95
    assert quality.score_quality(docs, known.filter("false")).count() == len(rows)
    assert quality.score_quality(empty, known).count() == 0
