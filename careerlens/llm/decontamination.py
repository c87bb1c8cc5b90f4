"""Finding benchmark items in documents, also after edits.

An item leaks if some passage of a document turns into it with few word edits.  Comparing every
passage with every item by edit distance would be far too slow, so passages are embedded: a random
walk copies the words of a passage and steps on or stays, as a hash of the word and the step decides.
Two passages a few edits apart soon walk in step again, so most places of their embeddings are equal,
and keys made of a few sampled places find such pairs as bucket mates.  Many walks and samples bring
the chance to miss one close to zero.  Each pair found is then confirmed by its exact edit distance.

Only windows that could be within reach are embedded.  Each edit destroys two pairs of neighbouring
words at most, so a passage without enough word pairs of any item needs no look, and no leak is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.llm.tokens import in_chunks
from careerlens.llm.words import mix, run_hashes, split_words

# Shorter items only count as exact copies; with edits, clean text would hold them by chance.
MIN_WORDS = 10
# Edits that an item may have, as a share of its words.
MAX_EDITS = 0.2
WALKS = 8
KEYS_PER_WALK = 8
SAMPLED = 4
# Items that one pass over the documents looks for: a few tens of megabytes of keys.
ITEMS_PER_PASS = 20_000

_PAIR_BITS = 1 << 22
_NEAR = 8
_WINDOWS = 8_192


def allowed_edits(length: int) -> int:
    return int(MAX_EDITS * length)


def embedding_keys(passages: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bucket keys of passages, rows of word hashes padded with zeros; one column for each sample."""
    n, steps = len(passages), 3 * int(lengths.max())
    rows = np.arange(n)
    draws = np.random.default_rng(7).random((WALKS, KEYS_PER_WALK, SAMPLED))
    padded = np.pad(passages, ((0, 0), (0, 1)))
    keys = []
    for walk in range(WALKS):
        seed = np.uint64(1 + 1_000 * walk)
        walked, at = np.zeros((n, steps), dtype=np.uint64), np.zeros(n, dtype=np.int64)
        for step in range(steps):
            if step % 64 == 0:
                turns = mix(padded + seed + np.uint64(step))
            walked[:, step] = padded[rows, at]
            on = (turns[rows, at] >> np.uint64(step % 64)) & np.uint64(1)
            at = np.minimum(at + on.astype(np.int64), lengths)
        for number, draw in enumerate(draws[walk]):
            key = lengths.astype(np.uint64) * np.uint64(WALKS * KEYS_PER_WALK) + np.uint64(walk * KEYS_PER_WALK + number)
            for share in draw:
                key = mix(key + walked[rows, (share * 3 * lengths).astype(np.int64)])
            keys.append(key)
    return np.column_stack(keys)


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest word edits between ``item`` and any part of ``text``, and where that part ends."""
    ramp = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for k, word in enumerate(item, start=1):
        step = np.concatenate([[k], np.minimum(row[1:] + 1, row[:-1] + (text != word))])
        row = np.minimum.accumulate(step - ramp) + ramp
    return int(row.min()), int(row.argmin())


@dataclass
class ItemIndex:
    """Items of one pass with their keys and word pairs."""

    ids: list[int]
    words: list[np.ndarray]
    lengths: np.ndarray
    keys: np.ndarray
    owners: np.ndarray
    pair_bits: np.ndarray
    pairs: dict[int, np.ndarray]  # by length of item
    held_pairs: np.ndarray  # each item's distinct pairs, in order, and the items that hold them
    holders: np.ndarray

    @staticmethod
    def build(ids: list[int], words: list[np.ndarray]) -> ItemIndex:
        size = np.array([len(w) for w in words])
        padded = np.zeros((len(words), size.max()), dtype=np.uint64)
        for row, own in zip(padded, words):
            row[:len(own)] = own
        keys = embedding_keys(padded, size)
        order = np.argsort(keys.reshape(-1))
        pairs = {n: np.unique(np.concatenate([run_hashes(w, 2) for w in words if len(w) == n]))
                 for n in np.unique(size).tolist()}
        bits = np.zeros(_PAIR_BITS, dtype=bool)
        for own in pairs.values():
            bits[(own % np.uint64(_PAIR_BITS)).astype(np.int64)] = True
        own_pairs = [np.unique(run_hashes(w, 2)) for w in words]
        held, holders = np.concatenate(own_pairs), np.repeat(np.arange(len(words)), [len(own) for own in own_pairs])
        by_pair = np.argsort(held)
        return ItemIndex(ids, words, np.unique(size), keys.reshape(-1)[order], order // keys.shape[1], bits, pairs,
                         held[by_pair], holders[by_pair])

    def windows(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the item-sized windows with enough word pairs of items.

        A window may run over the end of its text by as many words as a leak may lack.
        """
        pairs = run_hashes(words, 2)
        hit = self.pair_bits[(pairs % np.uint64(_PAIR_BITS)).astype(np.int64)]
        count = np.concatenate([[0], np.cumsum(hit)])
        # A window with enough pairs has three within eight places somewhere.
        dense = np.flatnonzero(count[np.minimum(np.arange(len(pairs)) + _NEAR, len(pairs))] - count[:-1] >= 3)
        reach = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(reach, np.maximum(dense - self.lengths.max(), 0), 1)
        np.add.at(reach, np.minimum(dense + _NEAR, len(words)), -1)
        near = np.flatnonzero(np.cumsum(reach[:-1]) > 0)
        ends = starts[np.searchsorted(starts, near, side="right")]
        place = np.flatnonzero(hit)
        # The number of each word's run of equal words in its text, with a place before and after all.
        opens = np.concatenate([[True], words[1:] != words[:-1]])
        opens[starts[:-1][starts[:-1] < len(words)]] = True
        run = np.concatenate([[0], np.cumsum(opens), [-1]])
        found, sizes = [], []
        for length in self.lengths.tolist():
            own = place[np.isin(pairs[place], self.pairs[length])]
            edits = allowed_edits(length)
            fits = near + length - edits <= ends
            inside, last = near[fits], np.minimum(near + length, ends)[fits] - 1
            held = np.searchsorted(own, last) - np.searchsorted(own, inside)
            enough = inside[held >= length - 1 - 2 * edits]
            # Within one word over and over all windows are equal; the first and the last stand for them.
            enough = enough[run[enough] != run[np.minimum(enough + length, len(words)) + 1]]
            found.append(enough)
            sizes.append(np.full(len(enough), length))
        return np.concatenate(found), np.concatenate(sizes)

    def candidates(self, words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> set[tuple[int, int]]:
        """(item, window start) of windows that share a key with an item."""
        found: set[tuple[int, int]] = set()
        for at in range(0, len(first), _WINDOWS):
            own, length = first[at:at + _WINDOWS], sizes[at:at + _WINDOWS]
            columns = np.arange(length.max())
            passages = np.where(columns < length[:, None], words[np.minimum(own[:, None] + columns, len(words) - 1)],
                                np.uint64(0))
            keys = embedding_keys(passages, length)
            low, high = (np.searchsorted(self.keys, keys.reshape(-1), side=side) for side in ("left", "right"))
            for place in np.flatnonzero(high > low).tolist():
                start = int(own[place // keys.shape[1]])
                found.update((int(item), start) for item in self.owners[low[place]:high[place]])
        return found

    def candidates_at_ends(self, words: np.ndarray, first: np.ndarray, sizes: np.ndarray,
                           ends: np.ndarray) -> set[tuple[int, int]]:
        """(item, window start) of windows that run over the end of their text and hold enough pairs of an item.

        A text has few such windows, too few chances for sampled keys, so pairs are counted for each item.
        """
        found: set[tuple[int, int]] = set()
        # The first window of a text and length holds all that the later ones do.
        new = np.ones(len(first), dtype=bool)
        new[1:] = (ends[1:] != ends[:-1]) | (sizes[1:] != sizes[:-1])
        for start, length, end in zip(first[new].tolist(), sizes[new].tolist(), ends[new].tolist()):
            pairs = run_hashes(words[start:end], 2)
            low, high = (np.searchsorted(self.held_pairs, pairs, side=side) for side in ("left", "right"))
            items, held = np.unique(np.concatenate([self.holders[a:b] for a, b in zip(low, high)]), return_counts=True)
            enough = items[held >= length - 1 - 2 * allowed_edits(length)]
            found.update((item, start) for item in enough.tolist() if len(self.words[item]) == length)
        return found

    def leaks(self, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, last word) for each item and text that hold a confirmed leak."""
        if len(words) < 2:
            return []
        best: dict[tuple[int, int], tuple[int, int]] = {}
        checked: dict[tuple[int, int], int] = {}
        first, sizes = self.windows(words, starts)
        ends = starts[np.searchsorted(starts, first, side="right")]
        over = first + sizes > ends
        found = self.candidates(words, first[~over], sizes[~over])
        found |= self.candidates_at_ends(words, first[over], sizes[over], ends[over])
        for item, start in sorted(found):
            text = int(np.searchsorted(starts, start, side="right")) - 1
            if start < checked.get((text, item), 0):
                continue  # an earlier look went as far as this window
            own = self.words[item]
            edits = allowed_edits(len(own))
            a, b = max(int(starts[text]), start - edits), min(int(starts[text + 1]), start + 2 * len(own) + edits)
            checked[text, item] = start + len(own)
            distance, end = edit_distance_within(own, words[a:b])
            if distance <= edits:
                best[text, item] = min(best.get((text, item), (distance, a + end)), (distance, a + end))
        return [(text, item, edits, end - int(starts[text])) for (text, item), (edits, end) in best.items()]


def exact_copies(words: np.ndarray, starts: np.ndarray, items: list[np.ndarray]) -> list[tuple[int, int, int, int]]:
    """(text, item, 0, last word) for the first exact copy of each item in each text."""
    found = []
    for length in sorted({len(item) for item in items}):
        own = np.array([k for k, item in enumerate(items) if len(item) == length])
        known = np.concatenate([run_hashes(items[k], length) for k in own])
        order = np.argsort(known)
        own, known = own[order], known[order]
        runs = run_hashes(words, length)
        at = np.flatnonzero(np.isin(runs, known))
        text = np.searchsorted(starts, at, side="right") - 1
        inside = at + length <= starts[text + 1]
        at, text = at[inside], text[inside]
        order = np.lexsort((at, runs[at], text))
        at, text = at[order], text[order]
        first = np.ones(len(at), dtype=bool)
        first[1:] = (text[1:] != text[:-1]) | (runs[at[1:]] != runs[at[:-1]])
        at, text = at[first], text[first]
        low, high = (np.searchsorted(known, runs[at], side=side) for side in ("left", "right"))
        for t, end, a, b in zip(text.tolist(), (at + length - starts[text]).tolist(), low.tolist(), high.tolist()):
            found += [(t, item, 0, end) for item in own[a:b].tolist()]
    return found


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, n_edits, last_word) for each benchmark item that a document holds.

    ``docs`` has (doc_id, text), ``items`` (item_id, text).  A document holds an item if a passage of
    it differs by at most a fifth of the item's words, with A-Z lower-cased; ``n_edits`` is the
    smallest number of inserted, deleted and replaced words, ``last_word`` the number of words up to
    the end of that passage.  Items with fewer than ten words only count as exact copies.  Null or empty
    texts hold nothing, and items without id or words are not looked for.  Repeated documents are reported as often as they occur, and
    other columns are ignored.  Every ``ITEMS_PER_PASS`` items take a pass over the documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, item_id long, n_edits int, last_word int"

    def one_pass(ids: list[int], texts: list[str]) -> DataFrame | None:
        words = split_words(pa.array(texts, pa.string()), lower=True)
        own = [(i, words.hashes[a:b]) for i, a, b in zip(ids, words.starts[:-1], words.starts[1:]) if b > a]
        if not own:
            return None
        long, short = ([row for row in own if (len(row[1]) >= MIN_WORDS) == kind] for kind in (True, False))
        shared = spark.sparkContext.broadcast((vars(ItemIndex.build(*map(list, zip(*long)))) if long else None, short))

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fields, short = shared.value
            index = ItemIndex(**fields) if fields else None
            short_ids, short_words = [row[0] for row in short], [row[1] for row in short]
            for batch in batches:
                for part in in_chunks(batch, "text"):
                    split = split_words(part.column("text"), lower=True)
                    found = [(text, index.ids[item], *rest) for text, item, *rest in
                             index.leaks(split.hashes, split.starts)] if index else []
                    found += [(text, short_ids[item], *rest) for text, item, *rest in
                              exact_copies(split.hashes, split.starts, short_words)]
                    ids = part.column("doc_id")
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([row[0] for row in found], pa.int64())),
                         pa.array([row[1] for row in found], pa.int64()),
                         pa.array([row[2] for row in found], pa.int32()), pa.array([row[3] for row in found], pa.int32())],
                        ["doc_id", "item_id", "n_edits", "last_word"])

        return docs.mapInArrow(searched, schema)

    found, ids, texts = spark.createDataFrame([], schema), [], []
    rows = items.filter("item_id is not null and text is not null").dropDuplicates(["item_id", "text"])
    for row in rows.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        if len(ids) == ITEMS_PER_PASS:
            done = one_pass(ids, texts)
            found, ids, texts = found.unionByName(done) if done is not None else found, [], []
    done = one_pass(ids, texts) if ids else None
    return found.unionByName(done) if done is not None else found
