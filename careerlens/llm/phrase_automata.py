"""Removing repeated passages of words with Aho-Corasick automata.

Passages that may recur meet in shards (see ``passages``).  Each shard compiles the word sequences of
its windows into an automaton, streams all its passages through it, and so finds every place of every
sequence in one pass.  Places in a document other than the first one to hold a sequence are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.llm.passages import Unit, covered, repeated_spans
from careerlens.llm.tokens import in_chunks
from careerlens.llm.words import split_words

WINDOW = 50


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.starts, words.hashes


def earlier_windows(contents: list[np.ndarray], ranks: list[np.ndarray]) -> list[np.ndarray]:
    """For each 50-word window of each content, whether an equal one has a lower rank."""
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    # The letters of an automaton have 32 bits at most, so words are numbered.
    numbers = np.unique(np.concatenate(contents), return_inverse=True)[1] + 1
    passages = [tuple(own.tolist()) for own in np.split(numbers, np.cumsum([len(c) for c in contents])[:-1])]
    for passage, own in zip(passages, ranks):
        for at, rank in enumerate(own.tolist()):
            phrase = passage[at:at + WINDOW]
            automaton.add_word(phrase, min(rank, automaton.get(phrase, rank)))
    automaton.make_automaton()
    marks = []
    for passage, own in zip(passages, ranks):
        least = own.copy()
        for end, rank in automaton.iter(passage):
            least[end - WINDOW + 1] = rank
        marks.append(least < own)
    return marks


WORDS = Unit(window=WINDOW, run=8, split=_word_codes, within_document=False, earlier=earlier_windows)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a 50-word sequence that also starts in a document with a smaller id.

    Returns (doc_id, n_words, n_removed, kept) for each row of ``docs`` (doc_id, text), with the words
    that are left joined by one space.  Sequences are judged on the input.  A null text has no words.
    Ids name documents: rows that repeat id and text get the same result, and rows without an id stay
    whole and take nothing from others.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(docs.filter("doc_id is not null"), WORDS).withColumnRenamed("doc_id", "owner")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, "text"):
                rows = []
                for doc_id, own, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "spans", "text"))):
                    words = text.encode().split()  # bytes split at ASCII white space only
                    lost = covered(own, len(words))
                    kept = [word for word, gone in zip(words, lost.tolist()) if not gone] if lost.any() else words
                    rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(spans, F.col("doc_id") == F.col("owner"), "left") \
        .select("doc_id", "text", "spans") \
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
