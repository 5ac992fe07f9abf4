"""Vectorised word splitting and hashing for the Arrow batches of a Spark task.

Separators are ASCII characters, so words can be found on UTF-8 bytes.  All
functions work on whole texts; batches are cut into slices of whole documents
only to bound a task's memory.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

SLICE_BYTES = 4 << 20

_MIX = np.random.default_rng(20240229).integers(1, 2**63, 512, dtype=np.uint64) | np.uint64(1)
_BYTE_CODE, _BASE = _MIX[:256], int(_MIX[300])
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for the bytes of the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


BLANKS = separators((0x20, 0x20), (0x09, 0x0D))
# Everything in ASCII but digits and lower-case letters.
NON_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of consecutive documents: ``data[starts[i]:ends[i]]`` is word ``i`` of document ``doc[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # index of each document's first word, with the word count appended

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return _word_hashes(self.data, self.starts, self.ends)

    def joined(self, keep: np.ndarray) -> list[bytes]:
        """Per document, its words where ``keep`` is True, joined by one space."""
        raw = self.data.tobytes()
        word = [raw[s:e] for s, e in zip(self.starts[keep].tolist(), self.ends[keep].tolist())]
        at = np.concatenate(([0], np.cumsum(keep)))[self.first].tolist()
        return [b" ".join(word[a:b]) for a, b in zip(at[:-1], at[1:])]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            step = np.full(max(n, SLICE_BYTES // 4 + 1), base, np.uint64)
            step[0] = 1
            _powers[k] = np.multiply.accumulate(step)
    return _powers


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES // 4, "right")))
        part = data[low:ends[to - 1]]
        power, inverse = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[part] * power[:len(part)], out=total[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((total[e] - total[s]) * inverse[s])
        at = to
    return out


def split_words(texts: pa.Array, separator: np.ndarray = BLANKS, lower: bool = False) -> Words:
    """Words of each text (NULL has none); ``lower`` lower-cases A-Z first."""
    texts = pa.array(texts.fill_null("")).cast(pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        data = _LOWER[data]
    inside = ~separator[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = at[1:] > at[:-1]
    begins[at[:-1][full]] = inside[at[:-1][full]]
    stops[at[1:][full] - 1] = inside[at[1:][full] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, at)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, starts, ends, doc, first)


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes, regardless of document borders."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _MIX[(310 + 31 * seed + k) % 512]
    return mix(total)


_kept: dict[int | None, dict] = {}


def stage_cache() -> dict:
    """What this worker keeps from one task to the next of the same stage.

    Spark uses a worker for the tasks of many jobs, so another stage's cache is
    dropped: it would only take memory from the tasks that follow.
    """
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if stage not in _kept:
        _kept.clear()
        _kept[stage] = {}
    return _kept[stage]


def free_memory() -> None:
    """Give what Arrow and numpy no longer use back to the system, which a waiting worker would otherwise keep."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``size`` text bytes and ``rows`` rows, or one longer document."""
    stage_cache()  # an earlier stage's goes before this one needs memory
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string())
        total = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        at = 0
        while at < batch.num_rows:
            to = min(at + rows, max(at + 1, int(np.searchsorted(total, total[at] + size, "right")) - 1))
            yield batch.slice(at, to - at)
            at = to
        del batch, column, total
        free_memory()
