"""Near-duplicate vectors by an inverted multi-index.

Each half of the unit vectors has a codebook of its own; the pairs of codewords
form a fine grid of cells at the cost of two small codebooks. A vector is stored
in its own cell and looks for neighbours in the nearest cells, in the order of
the multi-sequence algorithm. How many cells it visits is set beforehand, on
pairs made to lie exactly at the similarity limit, so that the wanted share of
the hardest neighbours is reached. Cosines are then verified in double precision.

Equal vectors are merged first. A full cell is cut into blocks of stored and of
searching vectors, and each pair of blocks is a task that returns a count of
links and one link to its group for each vector, never a list of pairs.

Vectors that are null, empty or zero, hold a null or non-finite component, or
differ in length from most others link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm.graph import connected_components, roots
from goldvein.session import cut_lineage

STORED_BLOCK, SEARCH_BLOCK = 4096, 16384


def unit(rows: list | pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of non-zero finite vectors, scaled to length 1."""
    x = np.array(rows if isinstance(rows, list) else rows.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    """Centres of ``x`` by k-means."""
    centres = x[rng.choice(len(x), size, replace=len(x) < size)]
    for _ in range(rounds):
        nearest = distances(x, centres).argmin(axis=1)
        for i in range(size):
            if (own := nearest == i).any():
                centres[i] = x[own].mean(axis=0)
    return centres


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centres, but for a constant per row."""
    return (centres**2).sum(axis=1) - 2 * x @ centres.T


class MultiIndex:
    """Two codebooks and the number of cells to visit."""

    def __init__(self, sample: np.ndarray, size: int, least: float, recall: float):
        rng = np.random.default_rng(11)
        self.half = max(1, sample.shape[1] // 2)
        self.books = [codebook(sample[:, : self.half], size, rng), codebook(sample[:, self.half :], size, rng)]
        self.size = size
        other = rng.normal(size=sample.shape)
        other -= (other * sample).sum(axis=1, keepdims=True) * sample
        other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
        own = self.cells(least * sample + (1 - least**2) ** 0.5 * other, 1)[:, 0]
        self.visits = 1
        while self.visits < size * size:
            if (self.cells(sample, self.visits) == own[:, None]).any(axis=1).mean() >= recall:
                break
            self.visits = min(size * size, self.visits * 5 // 4 + 1)

    def cells(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each row, the nearest first.

        Of cells sorted by rank in both halves, the nearest ``visits`` have ranks whose product
        is at most ``visits``, so only those are compared.
        """
        parts = [distances(x[:, : self.half], self.books[0]), distances(x[:, self.half :], self.books[1])]
        order = [p.argsort(axis=1) for p in parts]
        left, right = np.array([
            (i, j) for i in range(min(self.size, visits)) for j in range(min(self.size, visits // (i + 1)))
        ]).T
        near = [np.take_along_axis(p, o, axis=1) for p, o in zip(parts, order, strict=True)]
        best = (near[0][:, left] + near[1][:, right]).argsort(axis=1, kind="stable")[:, :visits]
        rows = np.arange(len(x))[:, None]
        return order[0][rows, left[best]] * self.size + order[1][rows, right[best]]


def linked(least: float):
    """Compares searching with stored vectors of a cell: counts of links, and a link to each one's group."""

    def compare(searching: pa.Table, stored: pa.Table) -> pa.Table:
        a = b = np.zeros(0, np.int64)
        ids, links = searching["id"].to_numpy(), np.zeros(len(searching), np.int64)
        if len(searching) and len(stored):
            own, sizes, x = stored["own"].to_numpy(), stored["size"].to_numpy(), unit(stored["near"])
            for at in range(0, len(searching), 1024):
                part = ids[at : at + 1024]
                near = unit(searching["vector"].slice(at, 1024)) @ x.T >= least
                near &= part[:, None] != own
                links[at : at + 1024] = near @ sizes
                i, j = near.nonzero()
                if len(i):
                    a, b = roots(np.concatenate([a, part[i]]), np.concatenate([b, own[j]]))
        far = a != b
        found = links > 0
        return pa.table({
            "id": np.concatenate([ids[found], a[far]]),
            "links": np.concatenate([links[found], np.zeros(far.sum(), np.int64)]),
            "root": np.concatenate([ids[found], b[far]]),
        })

    return compare


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 10_000,
) -> DataFrame:
    """``id``, ``n_links`` (other vectors with a cosine of at least ``least``) and ``component`` of each row.

    The codebooks are fitted on ``sample_rows`` vectors; all vectors are indexed and searched.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(finite & F.exists("vector", lambda x: x != 0))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    lonely = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    if lengths is None:
        return lonely
    usable = usable.where(F.size("vector") == lengths["n"])
    classes = cut_lineage(
        usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("size"))
    )
    total = classes.count()
    sample = classes.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toArrow()
    index = MultiIndex(unit(sample["vector"]), int(np.clip((total / 500) ** 0.5, 1, 256)), least, recall)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.cells(unit(batch["vector"]), index.visits)
                lists = pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], cells.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])

    grid = classes.select("id", "size", "vector").mapInArrow(
        placed, "id long, size long, vector array<double>, cells array<long>"
    )
    stored = grid.select("id", "size", "vector", F.col("cells")[0].alias("cell"))
    searching = grid.select("id", "vector", F.explode("cells").alias("cell"))
    blocks = lambda df, name, rows: df.groupBy("cell").agg(F.ceil(F.count("*") / rows).cast("int").alias(name))
    full = cut_lineage(
        blocks(stored, "stored_blocks", STORED_BLOCK).join(blocks(searching, "search_blocks", SEARCH_BLOCK), "cell")
    )
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = stored.join(full, "cell").select("*", own("stored_blocks").alias("s"), every("search_blocks").alias("q"))
    searching = searching.join(full, "cell").select("*", own("search_blocks").alias("q"), every("stored_blocks").alias("s"))
    key = ["cell", "s", "q"]
    found = cut_lineage(
        searching.select(*key, "id", "vector").groupBy(*key)
        .cogroup(stored.select(*key, F.col("id").alias("own"), "size", F.col("vector").alias("near")).groupBy(*key))
        .applyInArrow(linked(least), "id long, links long, root long")
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = classes.join(links, "id", "left").join(components, "id", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    return usable.join(judged, "vector").select("id", "n_links", "component").union(
        lonely.join(usable.select("id"), "id", "left_anti")
    )
