"""Passages of a text that repeat the same words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are equal, the period being
the smallest such distance, and which no neighbouring word extends. It counts from ``COPIES``
periods and ``LEAST_WORDS`` words on.

Every word of a run occurs at least ``COPIES`` times in it. A word that is rarer within a segment of
the text therefore lies in no run and splits the segment. Splitting goes on within the parts, where
more words have become rare, until nothing changes; most texts vanish on the way. The surviving
segments are scanned lag by lag. For each lag only whole blocks of that length are compared, by sums
that identify their words, so that all lags of n words take about n log n steps; what looks like a run
is then compared word by word.

Null and empty texts, and texts of white space, have no words and no runs.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

COPIES, LEAST_WORDS = 4, 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def segments(codes: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches in which every word occurs often enough to lie in a run."""
    stable, open_to_split = [], [(0, len(codes))]
    while open_to_split:
        start, end = open_to_split.pop()
        places, counts = np.unique(codes[start:end], return_inverse=True, return_counts=True)[1:]
        rare = np.flatnonzero(counts[places] < COPIES)
        if not len(rare):
            stable.append((start, end))
            continue
        cuts = np.concatenate([[-1], rare, [end - start]]) + start
        long = np.flatnonzero(np.diff(cuts) > LEAST_WORDS)
        open_to_split += zip((cuts[long] + 1).tolist(), cuts[long + 1].tolist(), strict=True)
    return stable


def runs_by_lag(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a segment as start, length and period."""
    n = len(codes)
    powers = np.cumprod(np.full(n + 1, FACTOR)) * np.uint64(pow(int(FACTOR), -1, 2**64))
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * MIX
    mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers[:n])])
    covered_to = np.zeros(n, np.int64)
    found = []
    for lag in range(1, n // COPIES + 1):
        blocks = np.diff(sums[::lag])
        same = blocks[1:] == blocks[:-1] * powers[lag]
        # A run of four periods holds two neighbouring blocks that are equal to the ones after them.
        hits = np.flatnonzero(same[1:] & same[:-1])
        if not len(hits):
            continue
        # Within a run of a smaller period, multiples of that period add nothing.
        hits = hits[covered_to[hits * lag] < (hits + COPIES - 1) * lag]
        for group in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else ():
            low, high = max(0, (group[0] - 1) * lag), min(n - lag, (group[-1] + 3) * lag)
            differs = np.flatnonzero(codes[low:high] != codes[low + lag : high + lag]) + low
            for before, after in pairwise([low - 1, *differs.tolist(), high]):
                start, length = before + 1, after - before - 1 + lag
                if length >= max(LEAST_WORDS, COPIES * lag):
                    found.append((start, length, lag))
                    own = covered_to[start : start + length]
                    np.maximum(own, start + length, out=own)
    return found


def judged(text: bytes | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text by start and period, and its words with only the first period of each run."""
    words = (text or b"").split()
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    runs = sorted(
        ((start + at, length, lag) for start, end in segments(codes) for at, length, lag in runs_by_lag(codes[start:end])),
        key=lambda run: (run[0], run[2]),
    )
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    if runs:
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """``runs`` (start, length and period in words, by start and period) and ``collapsed`` of a text.

    ``collapsed`` holds the words, joined by one space, without the repetitions: of each run only the
    first period stays. Words end at ASCII white space and are numbered from 0.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        found = [judged(t) for t in texts.cast(pa.binary()).to_pylist()]
        runs = np.array([run for of_text, _ in found for run in of_text], np.int64).reshape(-1, 3)
        ends = np.cumsum([0, *[len(of_text) for of_text, _ in found]]).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUN))
        collapsed = pa.array([c for _, c in found], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, rows), collapsed], ["runs", "collapsed"])

    return find(text)
