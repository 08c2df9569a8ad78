"""Document quality from text statistics, learned from labelled documents.

A document is described by shares of characters and words that tell running
text from shouting, tables, symbols and repetition. Random Fourier features of
these statistics approximate a Gaussian kernel, so a ridge regression on them is
a kernel regression whose size does not depend on the data: each partition sums
its part of the normal equations, and only the sums are collected. Isotonic
regression over a histogram of the raw scores of labelled documents that the
regression did not see turns them into probabilities.

Null and empty texts have statistics of zero and get the score those deserve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 300
BINS = 1000
#: Class of each byte: other, lower case, upper case, digit, blank, sentence mark, other sign, non-ASCII.
BYTE_CLASS = np.array([
    7 if b > 127 else 1 if chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit()
    else 4 if chr(b).isspace() else 5 if chr(b) in ".,;:?'\"()-" else 6 if b > 32 else 0
    for b in range(256)
], np.uint8)
STATISTICS = 16


def statistics(text: str | None) -> list[float]:
    """``STATISTICS`` figures of a text, most of them shares between 0 and 1."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * STATISTICS
    count = np.bincount(BYTE_CLASS[np.frombuffer(raw, np.uint8)], minlength=8) / len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False))
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        *count[1:].tolist(),
        np.log1p(len(words)) / 10,
        min(len(raw) / len(words) / 20, 2.0),
        len(set(words)) / len(words),
        pairs / max(1, len(words) - 1),
        repeated / len(words),
        len(set(lines)) / len(lines),
        sum(w.isupper() for w in words) / len(words),
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / len(words),
        sum(len(w) == 1 for w in words) / len(words),
    ]


def text_statistics(text: Column) -> Column:
    """``statistics`` of each text as an array."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measure(text)


def matrix(lists: pa.Array) -> np.ndarray:
    """Rows of statistics as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


@dataclass
class QualityModel:
    """Scaling, random directions, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    width: float = 4.0
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        rng = np.random.default_rng(5)
        directions = rng.normal(size=(STATISTICS, FEATURES)) / self.width
        waves = np.cos(np.clip((x - self.mean) / self.scale, -8, 8) @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.column_stack([waves * (2 / FEATURES) ** 0.5, np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Ridge scores, clipped to the range of the labels."""
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probabilities."""
        return np.interp(self.raw(x), *self.curve)


def isotonic(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Rising shares closest to ``positive / total`` (all totals above 0), by pooling neighbours."""
    pools: list[list[float]] = []
    for p, n in zip(positive, total, strict=True):
        pools.append([p, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([[p / n] * int(k) for p, n, k in pools])


def fit(labelled: DataFrame, ridge: float = 1e-3, partitions: int = 32) -> QualityModel:
    """Train on ``labelled``: ``id``, ``statistics`` and ``label`` (1 for good). A quarter of the rows calibrates."""
    rows = labelled.where("label is not null").select("id", "statistics", F.col("label").cast("double").alias("label"))
    moments = rows.agg(*[
        f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)
    ], F.avg("label")).first()
    if moments[-1] is None:
        flat = np.zeros(STATISTICS)
        return QualityModel(flat, flat + 1, weights=np.append(np.zeros(FEATURES), 0.5), curve=(np.array([0.0, 1.0]),) * 2)
    model = QualityModel(np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:-1]) + 1e-3)
    kept = F.pmod(F.xxhash64("id"), F.lit(4)) == 0

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(matrix(batch["statistics"]))
            total += x.T @ np.column_stack([x, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = rows.where(~kept).repartition(partitions).mapInArrow(sums, "sums binary").toArrow()["sums"]
    total = sum(np.frombuffer(p.as_py()).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    penalty = np.diag(np.append(np.full(FEATURES, ridge * max(total[-1, -2], 1)), 1e-9))
    model.weights = np.linalg.lstsq(total[:, :-1] + penalty, total[:, -1], rcond=None)[0]

    @F.arrow_udf("int")
    def bin_of(lists: pa.Array) -> pa.Array:
        return pa.array((model.raw(matrix(lists)) * BINS).astype(np.int32))

    held = (
        rows.where(kept).groupBy(bin_of("statistics").alias("bin"))
        .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas()
    )
    if len(held):
        curve = isotonic(held["good"].to_numpy() , held["n"].to_numpy())
        model.curve = (held["bin"].to_numpy() + 0.5) / BINS, curve
    else:
        model.curve = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def quality(statistics: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a text with these statistics is good."""

    @F.arrow_udf("double")
    def score(lists: pa.Array) -> pa.Array:
        return pa.array(model.score(matrix(lists)))

    return score(statistics)
