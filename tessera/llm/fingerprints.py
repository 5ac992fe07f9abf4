"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of passage digests.

A text's passages (its lines, cut at sentence ends, and long ones also where
their own bytes say so) are hashed, and each distinct digest is added to one cell in each of three tables.  A cell keeps a
count, the XOR of its digests and the XOR of their checksums.  Subtracting
the sketches of two versions leaves only what differs; cells with a single
digest are read and removed until none is left.  Where that gets stuck, the
pair is sketched again with four times the cells.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.words import Words, mix, separators, slices, split_words, window_hashes

TABLES, CELLS, GROWTH = 3, 4, 4
_PASSAGE_ENDS = separators((0x0A, 0x0D), (0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))
_CHECK = np.uint64(0x5DEECE66D1CE4E5B)
_CHECK_BITS = np.uint64(0xFFFFFFFF)  # how much of a checksum is kept
_STORED = "<u4", "<u8", "<u4"  # counts, digests and checksums in a stored fingerprint
# Passages over LONG bytes also end after each PLACE bytes whose hash is a multiple of PIECE.
LONG, PLACE, PIECE = 200, 8, 64


def _cut_long(passages: Words) -> Words:
    """``passages`` with long ones cut by content, so that an edit leaves the pieces elsewhere as they were."""
    cuts = [np.zeros(0, np.int64)]
    for k in np.flatnonzero(passages.ends - passages.starts > LONG).tolist():
        start, end = passages.starts[k], passages.ends[k]
        places = window_hashes(passages.data[start:end - 1].astype(np.uint64), PLACE)
        cuts.append(start + PLACE + np.flatnonzero(places % np.uint64(PIECE) == 0))
    starts, ends = (np.sort(np.concatenate([x, *cuts])) for x in (passages.starts, passages.ends))
    doc = passages.doc[np.searchsorted(passages.starts, starts, "right") - 1]
    return replace(passages, starts=starts, ends=ends, doc=doc, first=np.searchsorted(doc, np.arange(len(passages.first))))


class _Passages:
    """The distinct passage digests of each text of a column."""

    def __init__(self, texts: pa.Array) -> None:
        words = _cut_long(split_words(texts, _PASSAGE_ENDS))
        digest = words.hashes()
        order = np.lexsort((digest, words.doc))
        doc, digest = words.doc[order], digest[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (digest[1:] != digest[:-1])
        self.doc, self.digest = doc[new], digest[new]
        self.count = np.bincount(self.doc, minlength=len(texts))


class _Sketches:
    """One sketch of ``TABLES`` times ``cells`` cells for each of ``n`` rows."""

    def __init__(self, n: int, cells: int) -> None:
        self.n, self.cells = n, cells
        self.count = np.zeros((TABLES, n * cells), np.int64)
        self.digest = np.zeros((TABLES, n * cells), np.uint64)
        self.check = np.zeros((TABLES, n * cells), np.uint64)

    def add(self, row: np.ndarray, digest: np.ndarray, sign: int | np.ndarray) -> None:
        check = mix(digest ^ _CHECK) & _CHECK_BITS
        for k in range(TABLES):
            cell = row * self.cells + (mix(digest + np.uint64(k + 1)) % np.uint64(self.cells)).astype(np.int64)
            np.add.at(self.count[k], cell, sign)
            np.bitwise_xor.at(self.digest[k], cell, digest)
            np.bitwise_xor.at(self.check[k], cell, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, digest and sign of what the sketches hold, and which rows were read completely."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        idle, k = 0, 0
        while idle < TABLES:
            single = np.flatnonzero(np.abs(self.count[k]) == 1)
            single = single[self.check[k][single] == mix(self.digest[k][single] ^ _CHECK) & _CHECK_BITS]
            idle = 0 if len(single) else idle + 1
            if len(single):
                row, digest, sign = single // self.cells, self.digest[k][single], self.count[k][single]
                found.append((row, digest, sign))
                self.add(row, digest, -sign)
            k = (k + 1) % TABLES
        left = (self.count != 0).any(0) | (self.digest != 0).any(0)
        done = ~left.reshape(self.n, self.cells).any(1)
        row, digest, sign = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return row, digest, sign, done


def _encoded(passages: _Passages, n: int, cells: int) -> list[str]:
    """A sketch of each text and its number of passages, as base64."""
    sketch = _Sketches(n, cells)
    sketch.add(passages.doc, passages.digest, 1)
    parts = [x.astype(kind).reshape(TABLES, n, cells) for x, kind in zip((sketch.count, sketch.digest, sketch.check), _STORED)]
    return [base64.b64encode(int(size).to_bytes(8, "little") + b"".join(p[:, k].tobytes() for p in parts)).decode()
            for k, size in enumerate(passages.count)]


def _decoded(fingerprints: list[str], cells: int) -> _Sketches:
    """Stored sketches of ``cells`` cells a table."""
    raw = np.frombuffer(b"".join(base64.b64decode(f)[8:] for f in fingerprints), np.uint8).reshape(len(fingerprints), -1)
    sketch, at = _Sketches(len(fingerprints), cells), 0
    for name, kind in zip(("count", "digest", "check"), _STORED):
        size = TABLES * cells * np.dtype(kind).itemsize
        values = np.ascontiguousarray(raw[:, at:at + size]).view(kind).reshape(-1, TABLES, cells)
        target = getattr(sketch, name)
        target[:] = values.transpose(1, 0, 2).reshape(TABLES, -1)
        at += size
    return sketch


def _cells_of(fingerprint: str) -> int:
    stored = len(base64.b64decode(fingerprint)) - 8
    return stored // (TABLES * sum(np.dtype(kind).itemsize for kind in _STORED))


def _differences(a: _Passages, b: _Passages, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, digest and side (1: only in ``a``, -1: only in ``b``) of every difference."""
    found, open_, cells = [], np.ones(n, bool), CELLS
    while open_.any():
        index = np.cumsum(open_) - 1
        sketch = _Sketches(int(open_.sum()), cells)
        for side, sign in ((a, 1), (b, -1)):
            take = open_[side.doc]
            sketch.add(index[side.doc[take]], side.digest[take], sign)
        row, digest, sign, done = sketch.peel()
        rows = np.flatnonzero(open_)
        found.append((rows[row[done[row]]], digest[done[row]], sign[done[row]]))
        open_[rows[done]] = False
        cells *= GROWTH
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def fingerprint_texts(rows: DataFrame, fingerprints: dict[str, str], likeness: dict[str, tuple[str, str]],
                      carry: list[str], cells: int = CELLS) -> DataFrame:
    """``carry`` columns, then a fingerprint column for each text and a likeness column for each pair of texts.

    ``fingerprints`` maps new columns to text columns, ``likeness`` new columns
    to pairs of text columns.  Equal texts have equal fingerprints.  Likeness is
    the number of passages two texts share by the number either has, between 0
    and 1; two texts without passages (NULL, empty) are alike.
    """
    texts = list(dict.fromkeys([*fingerprints.values(), *(t for pair in likeness.values() for t in pair)]))
    longest = texts[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, longest):
            n = part.num_rows
            passages = {t: _Passages(part.column(t)) for t in texts}
            out = {c: part.column(c) for c in carry}
            for name, text in fingerprints.items():
                out[name] = pa.array(_encoded(passages[text], n, cells), pa.string())
            for name, (first, second) in likeness.items():
                a, b = passages[first], passages[second]
                apart = np.bincount(_differences(a, b, n)[0], minlength=n)
                either = (a.count + b.count + apart) / 2
                out[name] = pa.array(np.where(either > 0, (either - apart) / np.maximum(either, 1), 1.0), pa.float64())
            yield pa.record_batch(out)

    types = dict(rows.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in carry), *(f"`{c}` string" for c in fingerprints),
                        *(f"`{c}` double" for c in likeness)])
    return rows.select(*dict.fromkeys([*carry, *texts])).mapInArrow(run, schema)


def passage_differences(versions: DataFrame, old: str, new: str, carry: list[str]) -> DataFrame:
    """``carry`` columns with the digests of the passages ``removed`` from ``old`` and ``added`` in ``new``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, old):
            n = part.num_rows
            row, digest, side = _differences(_Passages(part.column(old)), _Passages(part.column(new)), n)
            out = {c: part.column(c) for c in carry}
            for name, sign in (("removed", 1), ("added", -1)):
                mine = side == sign
                order = np.lexsort((digest[mine], row[mine]))
                at = np.searchsorted(row[mine][order], np.arange(n + 1))
                out[name] = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(digest[mine][order].view(np.int64)))
            yield pa.record_batch(out)

    types = dict(versions.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in carry), "removed array<bigint>, added array<bigint>"])
    return versions.select(*dict.fromkeys([*carry, old, new])).mapInArrow(run, schema)


def fingerprint_differences(rows: DataFrame, old: str, new: str, carry: list[str]) -> DataFrame:
    """Subtract stored fingerprints: ``carry`` columns, then the passage digests ``removed`` and ``added``.

    The texts are not needed.  Both lists are NULL where a fingerprint is NULL,
    where the two were made with different numbers of cells, or where the texts
    differ in more passages than the cells can tell; make larger ones then.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column(old).to_pylist(), batch.column(new).to_pylist()))
            removed, added = ([None] * len(pairs) for _ in range(2))
            same_size: dict[int, list[int]] = {}
            for k, (a, b) in enumerate(pairs):
                if a is not None and b is not None and len(a) == len(b):
                    same_size.setdefault(_cells_of(a), []).append(k)
            for cells, at in same_size.items():
                left, right = (_decoded([pairs[k][side] for k in at], cells) for side in (0, 1))
                left.count -= right.count
                left.digest ^= right.digest
                left.check ^= right.check
                row, digest, sign, done = left.peel()
                for k in np.flatnonzero(done).tolist():
                    removed[at[k]], added[at[k]] = [], []
                for k, value, side in zip(row.tolist(), digest.astype(np.uint64).view(np.int64).tolist(), sign.tolist()):
                    if done[k]:
                        (removed if side > 0 else added)[at[k]].append(value)
            lists = {name: pa.array([x and sorted(x) for x in found], pa.list_(pa.int64()))
                     for name, found in (("removed", removed), ("added", added))}
            yield pa.record_batch({c: batch.column(c) for c in carry} | lists)

    types = dict(rows.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in carry), "removed array<bigint>, added array<bigint>"])
    return rows.select(*dict.fromkeys([*carry, old, new])).mapInArrow(run, schema)
