"""A text-quality classifier made of compressed sizes.

Text compresses best with a dictionary of its own kind.  One zstandard
dictionary is trained on good texts and one on bad ones; how much smaller a
text gets with the one than with the other, in proportion to its size, is
turned into a probability by a logistic curve fitted on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import excerpt, in_one_task
from tessera.llm.words import slices

DICTIONARY_BYTES = 110_000
SAMPLE_ROWS, SAMPLE_CHARS = 4000, 20_000


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score_texts(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good; NULL is an empty text."""
        return self._probability(_features(texts, self.good, self.bad))

    def _probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + (features - self.center) / self.scale @ self.weights[1:])))

    def score(self, docs: DataFrame, text: str = "text", columns: list[str] | None = None,
              output: str = "score") -> DataFrame:
        """``columns`` of ``docs`` (all by default) and the score of every whole text in ``output``.

        A column already called ``output`` is replaced.
        """
        kept = [c for c in (columns if columns is not None else docs.columns) if c != output]
        rows = docs.select(*kept, F.col(text).cast("string").alias("_scored_text"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "_scored_text"):
                found = self.score_texts(part.column("_scored_text").to_pylist())
                yield pa.record_batch([part.column(k) for k in range(len(kept))] + [pa.array(found, pa.float64())],
                                      names=[*kept, output])

        schema = docs.select(*kept).withColumn(output, F.lit(None).cast("double")).schema
        return rows.mapInArrow(run, schema)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    loaded = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=loaded, write_content_size=False, write_dict_id=False)


def _features(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """The size difference by compressed and by plain size, and both sizes' logarithms."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    raw = [(t or "").encode() for t in texts]
    a = np.array([len(with_good.compress(t)) for t in raw], float)
    b = np.array([len(with_bad.compress(t)) for t in raw], float)
    n = np.array([max(1, len(t)) for t in raw], float)
    return np.stack([(b - a) / np.maximum(a, b), (b - a) / n, np.log(a / n), np.log(n)], axis=1).reshape(-1, 4)


def _dictionary(texts: list[str]) -> bytes:
    samples = [t.encode() for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]  # too few to train on: they serve as they are


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
                        text: str = "text", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents for each dictionary and as many for the curve.

    The documents with the smallest id hashes are taken.  Those longer than
    ``SAMPLE_CHARS`` characters serve with as many from all over their text, so
    the task that trains holds a bounded amount.  Rows without a label are left
    out.  Without labels of one kind the score is near the share of good labels;
    without any it is 0.5.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"),
                          F.xxhash64(doc_id).alias("place")).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    for_curve = F.pmod("place", F.lit(2)) == 0
    chosen = known.filter(for_curve).withColumn("part", F.lit(2)).orderBy("place").limit(rows)
    for kind in (0, 1):
        chosen = chosen.unionByName(known.filter(~for_curve & (F.col("label") == kind))
                                    .withColumn("part", F.lit(kind)).orderBy("place").limit(rows))
    sample = (docs.select(F.col(doc_id).alias("doc_id"), excerpt(F.col(text), SAMPLE_CHARS).alias("text")).filter("text IS NOT NULL")
              .join(F.broadcast(chosen), "doc_id")  # at most three times `rows` ids
              .select("place", "text", "label", "part"))
    fitted = in_one_task(sample, _fit, "good binary, bad binary, center array<double>, scale array<double>, weights array<double>") or _fit([])
    return QualityModel(bytes(fitted["good"]), bytes(fitted["bad"]), *(np.array(fitted[c]) for c in ("center", "scale", "weights")))


def _fit(sample: list[dict]) -> dict:
    """The parts of a :class:`QualityModel` from rows of ``place, text, label, part``."""
    sample = sorted(sample, key=lambda r: (r["place"], r["text"]))
    bad, good = (_dictionary([r["text"] for r in sample if r["part"] == kind]) for kind in (0, 1))
    curve = [r for r in sample if r["part"] == 2]
    x = _features([r["text"] for r in curve], good, bad)
    y = np.array([r["label"] for r in curve], float)
    center = x.mean(0) if len(x) else np.zeros(4)
    scale = (x.std(0) if len(x) else np.ones(4)) + 1e-9
    return {"good": good, "bad": bad, "center": center.tolist(), "scale": scale.tolist(),
            "weights": _logistic((x - center) / scale, y).tolist()}


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Intercept and weights of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (y - p) / len(x) - ridge * w
        bend = x.T @ (x * (p * (1 - p))[:, None]) / len(x) + ridge * np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    return w
