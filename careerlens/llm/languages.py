"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  A trigram binds the vectors of its letters:
the first one is rotated by two places, the second by one, and all three are multiplied place by
place, so each order of letters gives a vector unlike all others.  A text bundles, that is adds, the
vectors of its trigrams, and so does the prototype of a language over all its texts.  The language
whose prototype has the largest cosine with a text names it.

A word stands between two word ends, which have a vector like letters do, and trigrams are centred on
its letters: "be" holds "_be" and "be_".
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.llm.tokens import in_chunks
from careerlens.llm.words import mix

DIMENSIONS = 2_048
UNKNOWN = "und"
# What a task holds at once: bytes and rows of text, and distinct trigrams with their vectors.
_CHUNK_BYTES = 2 << 20
_CHUNK_ROWS = 1_000
_CHUNK_TRIGRAMS = 4_096
_WORD_END = 0


@functools.cache
def _kinds() -> np.ndarray:
    """For each code point: 2 for a letter, 1 for a mark on one, 0 for anything else."""
    major = (unicodedata.category(chr(code))[0] for code in range(0x110000))
    return np.fromiter(({"L": 2, "M": 1}.get(kind, 0) for kind in major), dtype=np.uint8, count=0x110000)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The vector of each code point, the same in every process."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix(mix(letters.astype(np.uint64) + np.uint64(1))[:, None] + words)
    return np.unpackbits(bits.astype("<u8").view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def bound_vectors(letters: np.ndarray) -> np.ndarray:
    """The vectors of trigrams, given as rows of three code points."""
    known, place = np.unique(letters, return_inverse=True)
    first, second, third = place.reshape(letters.shape).T
    vectors = letter_vectors(known)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


@dataclass
class Trigrams:
    """How often each text holds each trigram."""

    letters: np.ndarray  # three code points for each distinct trigram
    text: np.ndarray
    trigram: np.ndarray
    has_letter: np.ndarray

    def bundles(self, group: np.ndarray, groups: int) -> np.ndarray:
        """The sum of trigram vectors over all texts of each group; ``group`` numbers the texts."""
        sums = np.zeros((groups, DIMENSIONS), dtype=np.float32)
        for first in range(0, len(self.letters), _CHUNK_TRIGRAMS):
            vectors = bound_vectors(self.letters[first:first + _CHUNK_TRIGRAMS])
            own = (self.trigram >= first) & (self.trigram < first + len(vectors))
            cells = group[self.text[own]] * len(vectors) + self.trigram[own] - first
            counts = np.bincount(cells, minlength=groups * len(vectors)).reshape(groups, -1)
            sums += counts.astype(np.float32) @ vectors
        return sums


def trigrams(texts: pa.Array) -> Trigrams:
    """Trigrams of lower-cased texts without nulls."""
    lowered = pc.utf8_lower(texts).to_pylist()
    # Every text ends with a line feed, which is no letter.
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(lowered)), [len(text) + 1 for text in lowered])
    kinds = _kinds()[codes]
    has_letter = np.bincount(owner[kinds == 2], minlength=len(lowered)) > 0
    codes = np.concatenate([[_WORD_END], np.where(kinds > 0, codes, _WORD_END)]).astype(np.uint64)
    centre = np.flatnonzero(codes)
    packed = codes[centre - 1] << np.uint64(42) | codes[centre] << np.uint64(21) | codes[centre + 1]
    found = pa.array(packed).dictionary_encode()
    distinct = found.dictionary.to_numpy()
    letters = np.stack([distinct >> np.uint64(shift) & np.uint64(0x1FFFFF) for shift in (42, 21, 0)], axis=1)
    return Trigrams(letters, owner[centre - 1], found.indices.to_numpy().astype(np.int64), has_letter)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, _CHUNK_ROWS):
            yield from in_chunks(batch.slice(first, _CHUNK_ROWS), "text", _CHUNK_BYTES)


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """The bundled vector of each language in ``docs`` (text, lang); rows with a null in either do not count.

    Partitions send sums, which Spark adds up.  The driver gets one vector for each language.
    """

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in _parts(batches):
            langs = part.column("lang").dictionary_encode()
            names = langs.dictionary.to_pylist()
            vectors = trigrams(part.column("text")).bundles(langs.indices.to_numpy().astype(np.int64), len(names))
            for name, vector in zip(names, vectors):
                sums[name] = sums.get(name, 0) + vector.astype(np.int64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(vector)],
                ["lang", "place", "value"])

    known = docs.select("text", "lang").dropna()
    rows = known.mapInArrow(bundled, "lang string, place int, value long") \
        .groupBy("lang", "place").agg(F.sum("value").alias("value")) \
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("vector")).collect()
    vectors = {row.lang: np.array(row.vector, dtype=np.float64) for row in sorted(rows, key=lambda row: row.lang)}
    return {lang: vector / np.linalg.norm(vector) for lang, vector in vectors.items() if vector.any()}


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter of all documents that no prototype is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Rows (doc_id, lang_pred, score), one for each row of ``docs`` (doc_id, text).

    ``score`` is the cosine with the language's prototype, or 0 where it is negative.  Texts that are
    null or hold no letter, and all texts if there are no prototypes, are ``und`` with a score of 0.
    The first language in order of names wins a tie.  Other columns are ignored.
    """
    names = [*prototypes, UNKNOWN]
    shared = docs.sparkSession.sparkContext.broadcast(  # 8 KB for each language
        np.array([*prototypes.values()], dtype=np.float32).reshape(-1, DIMENSIONS))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found = trigrams(part.column("text"))
            best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
            if len(shared.value) and found.has_letter.any():
                vectors = found.bundles(np.arange(part.num_rows), part.num_rows)
                cosines = vectors @ shared.value.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                best = np.where(found.has_letter, cosines.argmax(axis=1), best)
                score = np.where(found.has_letter, np.clip(cosines.max(axis=1), 0, 1), score)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names).take(pa.array(best)), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(compared, "doc_id long, lang_pred string, score double")
