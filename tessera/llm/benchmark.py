"""Finding test-set passages in training text with an FM-index over each shard of documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import NON_ALPHANUMERIC, Words, slices, split_words

WINDOW = 10
ITEM_BYTES = 32 << 20  # test text that is searched for in one pass over the documents
SAMPLE_EVERY = 8


class WaveletMatrix:
    """Counts of a symbol before a position of a sequence, from one bit vector for each binary digit."""

    def __init__(self, sequence: np.ndarray, symbols: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(symbols).bit_length()))):
            ones = (sequence >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, before, len(sequence) - int(before[-1])))
            sequence = np.concatenate((sequence[ones == 0], sequence[ones == 1]))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start, at = np.zeros_like(at), at.copy()
        for bit, before, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            at = np.where(one, zeros + before[at], at - before[at])
        return at - start


class FMIndex:
    """An index of runs of symbols (1 and up), each run ended by a 0, that finds all places of a phrase."""

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        n = len(text)
        order = _suffix_order(text)
        self.first = np.searchsorted(text[order], np.arange(symbols + 2))
        self.before = text[order - 1]
        self.ranks = WaveletMatrix(self.before, symbols)
        # Every eighth place is kept, and every start of a run, so that no step back leaves its run.
        self.kept = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.place, self.index, self.size = order[self.kept], np.cumsum(self.kept) - 1, n

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows ``[low, high)`` of the suffixes that begin with each phrase, read from its last word back."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            symbol = phrases[live, lengths[live] - step]
            low[live] = self.first[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place in the text of each suffix row, by stepping back to the nearest kept place."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(~self.kept[rows])):
            symbol = self.before[rows[open_]]
            rows[open_] = self.first[symbol] + self.ranks.rank(symbol, rows[open_])
            steps[open_] += 1
        return self.place[self.index[rows]] + steps


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; the end of each run counts as a symbol of its own."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum())
    width, n = 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        ranked = np.cumsum(np.concatenate(([0], key[order][1:] != key[order][:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = ranked
        if n == 0 or ranked[-1] == n - 1 or width >= n:
            return order
        width = min(2 * width, n)


@dataclass
class Phrases:
    """The distinct windows of test items: word symbols, lengths, and the items that hold each."""

    words: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    item_at: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "Phrases":
        text = split_words(items.column("text").combine_chunks(), NON_ALPHANUMERIC, lower=True)
        known, symbol = np.unique(text.hashes(), return_inverse=True)
        found: dict[tuple[int, ...], set[int]] = {}
        for k, (a, b) in enumerate(zip(text.first[:-1], text.first[1:])):
            own = (symbol[a:b] + 1).tolist()
            for at in range(max(1, len(own) - window + 1) if own else 0):
                found.setdefault(tuple(own[at:at + window]), set()).add(k)
        table = np.zeros((len(found), window), np.int64)
        for k, phrase in enumerate(found):
            table[k, :len(phrase)] = phrase
        return cls(known, table, np.array([len(p) for p in found], np.int64),
                   np.array([i for held in found.values() for i in sorted(held)], np.int64),
                   np.concatenate(([0], np.cumsum([len(held) for held in found.values()]))).astype(np.int64),
                   items.column("item_id").to_pylist())

    def occurrences(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and phrase of every occurrence within a document of ``text``."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.words) or not len(text.starts):
            return none
        hashes = text.hashes()
        symbol = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        symbol = np.where(self.words[symbol] == hashes, symbol + 1, 0)
        # A word that no test item has ends a run, and so does a document; runs shorter than any phrase hold none.
        starts = (symbol > 0) & np.concatenate(([True], (symbol[:-1] == 0) | (text.doc[1:] != text.doc[:-1])))
        run = np.cumsum(starts) - 1
        size = np.bincount(run[symbol > 0], minlength=max(1, int(starts.sum())))
        word = np.flatnonzero((symbol > 0) & (size[run] >= self.lengths.min()))
        if not len(word):
            return none
        last = np.concatenate((run[word][1:] != run[word][:-1], [True]))
        at = np.arange(len(word)) + np.concatenate(([0], np.cumsum(last)[:-1]))
        sequence, place = np.zeros(len(word) + int(last.sum()), np.int64), np.zeros(len(word) + int(last.sum()), np.int64)
        sequence[at], place[at] = symbol[word], word
        index = FMIndex(sequence, len(self.words))
        low, high = index.search(self.symbols, self.lengths)
        phrase = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[phrase]
        return place[index.locate(rows)], phrase


def _phrase_blocks(items: DataFrame, item_id: str, text: str, window: int) -> list[Phrases]:
    """The test items' phrases, in as many blocks as it takes to keep each within ``ITEM_BYTES``."""
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item_id"), F.col(text).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / ITEM_BYTES))
    return [Phrases.of(rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow(), window)
            for k in range(blocks)]


def find_test_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id") -> DataFrame:
    """``(doc_id, n_words, starts, ends, items)`` of every row of ``docs``.

    Words are runs of lower-cased ASCII letters, digits and non-ASCII
    characters.  A phrase is ``window`` consecutive words of a test item, or a
    shorter item as a whole.  ``starts`` and ``ends`` are the merged word spans
    of all phrase occurrences, ``items`` the sorted ids of the items they are
    from, as strings.  NULL texts have no words, items without words no phrases.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.array().cast("array<int>").alias("starts"), F.array().cast("array<int>").alias("ends"),
                       F.array().cast("array<string>").alias("items"))
    blocks = _phrase_blocks(items, item_id, text="text", window=window)
    kind = dict(rows.dtypes)["doc_id"]
    for k, phrases in enumerate(blocks):
        last = k == len(blocks) - 1
        carried = "n_words bigint" if last else "text string"
        rows = rows.mapInArrow(_searcher(phrases, last), f"doc_id {kind}, {carried}, starts array<int>, ends array<int>, items array<string>")
    return rows


def _searcher(phrases: Phrases, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text = split_words(part.column("text"), NON_ALPHANUMERIC, lower=True)
            word, phrase = phrases.occurrences(text)
            edge = np.zeros(len(text.starts) + 1, np.int64)
            np.add.at(edge, word, 1)
            np.add.at(edge, word + phrases.lengths[phrase], -1)
            for name, sign in (("starts", 1), ("ends", -1)):  # what earlier blocks of items found
                column = part.column(name)
                doc = np.repeat(np.arange(part.num_rows), np.diff(column.offsets.to_numpy()))
                np.add.at(edge, column.flatten().to_numpy() + text.first[doc], sign)
            hit = np.concatenate(([False], np.cumsum(edge[:-1]) > 0, [False]))
            inner = text.doc[1:] != text.doc[:-1]
            begin = np.flatnonzero(hit[1:-1] & (~hit[:-2] | np.concatenate(([True], inner))[:len(text.starts)]))
            stop = np.flatnonzero(hit[1:-1] & (~hit[2:] | np.concatenate((inner, [True]))[:len(text.starts)])) + 1
            at = pa.array(np.searchsorted(begin, text.first), pa.int32())
            base = text.first[text.doc[begin]]
            found = [set(x) for x in part.column("items").to_pylist()]
            pairs = np.unique(np.stack((text.doc[word], phrase), axis=1), axis=0)
            for doc, k in pairs.tolist():
                found[doc].update(phrases.names[i] for i in phrases.item[phrases.item_at[k]:phrases.item_at[k + 1]])
            out = {"doc_id": part.column("doc_id")}
            out |= {"n_words": pa.array(text.counts(), pa.int64())} if last else {"text": part.column("text")}
            out |= {"starts": pa.ListArray.from_arrays(at, pa.array(begin - base, pa.int32())),
                    "ends": pa.ListArray.from_arrays(at, pa.array(stop - base, pa.int32())),
                    "items": pa.array([sorted(x) for x in found], pa.list_(pa.string()))}
            yield pa.record_batch(out)
    return run


def without_test_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text",
                          item_id: str = "item_id") -> DataFrame:
    """``docs`` with the words of every test passage cut out of ``text``; other columns stay as they are.

    Texts without a passage are returned as they are.  All passages are found
    on the whole text before any is cut, however many blocks the items take.
    """
    blocks = _phrase_blocks(items, item_id, "text", window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = split_words(part.column(text), NON_ALPHANUMERIC, lower=True)
            found = [(first, first + phrases.lengths[phrase] - 1) for phrases in blocks for first, phrase in [phrases.occurrences(words)]]
            first, last = (np.concatenate(x) for x in zip(*found))
            texts = part.column(text).to_pylist()
            raw = {k: texts[k].encode() for k in np.unique(words.doc[first]).tolist()}
            base = np.concatenate(([0], np.cumsum([len((t or "").encode()) for t in texts])))
            gone = {k: np.zeros(len(t), bool) for k, t in raw.items()}
            for a, b, k in zip(words.starts[first].tolist(), words.ends[last].tolist(), words.doc[first].tolist()):
                gone[k][a - base[k]:b - base[k]] = True
            for k, t in raw.items():
                texts[k] = np.frombuffer(t, np.uint8)[~gone[k]].tobytes().decode()
            yield part.set_column(part.schema.get_field_index(text), part.schema.field(text), pa.array(texts, part.schema.field(text).type))

    return docs.mapInArrow(cut, docs.schema)
