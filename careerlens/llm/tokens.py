"""Fast encoding of whole text columns with a ``tokenizers`` file.

The library encodes an invented or rare word in about ten microseconds and a text of a few
thousand characters in milliseconds, while the same words come back in text after text.  The
encoder here cuts texts at places where every supported split rule cuts them as well, encodes
each distinct piece once, and puts the ids of whole texts together with array operations.

A cut falls before a single space or newline that stands between two characters that are not
white space.  Byte-level and word-level split patterns never match across such a place, and
neither normalisation nor special strings reach across it, so the ids equal those of the whole
text.  Where a neighbour might be white space beyond ASCII the text is not cut, which costs
time but never changes ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Encoded pieces kept by a worker, and their total characters; beyond either it starts afresh.
MAX_PIECES = 1_200_000
MAX_PIECE_CHARS = 24_000_000
_BATCH = 20_000
_CHUNK_BYTES = 16 << 20

_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = True
# Two-byte characters from U+00C0 on and four-byte ones; none of them is white space.
_SOLID_LEAD = _SOLID.copy()
_SOLID_LEAD[0xC3:0xE0] = True
_SOLID_LEAD[0xF0:0xF5] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, which defaults to the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send the tokenizer file (a few megabytes, whatever the data) to every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class PieceEncoder:
    """Encodes string arrays to token ids, remembering the ids of pieces seen before."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, models

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        if model["type"] == "BPE":
            # The model's own word cache only costs time here: no piece is encoded twice.
            options = ("unk_token", "continuing_subword_prefix", "end_of_word_suffix", "fuse_unk",
                       "byte_fallback", "ignore_merges")
            merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
            self._tokenizer.model = models.BPE(
                vocab=model["vocab"], merges=merges, cache_capacity=0,
                **{k: model[k] for k in options if model.get(k) is not None})
        self._model = self._tokenizer.model
        self._letters, self._lead = self._letter_forms()
        self._forget()

    def _units(self, text: str) -> list[str]:
        """What the model gets to see of a short text, as the tokenizer's own first steps give it."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [unit for unit, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _letter_forms(self) -> tuple[dict[int, str], str | None]:
        """Forms of the letters below U+0100 in the model's alphabet, and of a space before a word.

        No lead means that the tokenizer treats words in a way that rules out the short cut.
        """
        letters = {c: self._units(chr(c)) for c in range(256) if chr(c).isalpha()}
        forms = {c: units[0] for c, units in letters.items() if len(units) == 1}
        spaced, word = self._units(" Aé"), "Aé".translate(forms)
        whole = len(spaced) == 1 and spaced[0].endswith(word) and self._units("Aé") == [word]
        return forms, spaced[0][:-len(word)] if whole and len(forms) == len(letters) else None

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece; single words of plain letters go to the model without the other steps."""
        found: list = [None] * len(pieces)
        rest = []
        for k, piece in enumerate(pieces):
            word = piece[1:] if piece[:1] == " " else piece
            if self._lead is not None and word.isalpha() and max(word) < "\u0100":
                unit = word.translate(self._letters)
                found[k] = [t.id for t in self._model.tokenize(unit if word is piece else self._lead + unit)]
            else:
                rest.append(k)
        for k, encoding in zip(rest, self._tokenizer.encode_batch_fast([pieces[k] for k in rest],
                                                                       add_special_tokens=False)):
            found[k] = encoding.ids
        return found

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._chars = 0
        self._starts = np.zeros(0, dtype=np.int64)
        self._lengths = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        lengths, ids = [], []
        for at in range(0, len(pieces), _BATCH):
            for own in self._encode_pieces(pieces[at:at + _BATCH]):
                lengths.append(len(own))
                ids.extend(own)
        first = len(self._known)
        self._known.update(zip(pieces, range(first, first + len(pieces))))
        self._chars += sum(map(len, pieces))
        sizes = np.array(lengths, dtype=np.int64)
        starts = len(self._ids) + np.cumsum(sizes) - sizes
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, sizes])
        self._ids = np.concatenate([self._ids, np.array(ids, dtype=np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the n + 1 places where each text begins.

        Nulls count as empty texts.
        """
        ends, data = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        marks = np.zeros(len(data) + 1, dtype=bool)
        marks[_cuts(data)] = marks[ends] = True
        cuts = np.flatnonzero(marks)
        pieces = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        words = pieces.dictionary.to_pylist()
        fresh = [w for w in words if w not in self._known]
        if self._known and (len(self._known) + len(fresh) > MAX_PIECES or self._chars > MAX_PIECE_CHARS):
            self._forget()
            fresh = words
        if fresh:
            self._learn(fresh)
        slots = np.fromiter(map(self._known.__getitem__, words), dtype=np.int64, count=len(words))
        codes = slots[pieces.indices.to_numpy()]
        lengths = self._lengths[codes]
        before = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self._starts[codes] - before[:-1], lengths) + np.arange(before[-1])
        return self._ids[source], before[np.searchsorted(cuts, ends)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without gaps, and the n + 1 places where texts begin."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    wide = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return ends - ends[0], raw[ends[0]:ends[-1]]


def _cuts(data: np.ndarray) -> np.ndarray:
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[(at > 1) & (at < len(data) - 1)]
    before = _SOLID[data[at - 1]] | ((data[at - 1] >= 0x80) & (data[at - 2] >= 0xC3) & (data[at - 2] < 0xE0))
    return at[before & _SOLID_LEAD[data[at + 1]]]


def in_chunks(batch: pa.RecordBatch, column: str, size: int = _CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes, one row at least."""
    ends, _ = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


_ENCODERS: dict[int, PieceEncoder] = {}


def worker_encoder(definition: Broadcast) -> PieceEncoder:
    """This Python worker's encoder for a shared tokenizer; it outlives single tasks."""
    text = definition.value
    key = hash(text)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(text)
    return _ENCODERS[key]
