"""Nearest vectors by cosine, found with randomly rotated one-bit codes.

Every vector is scaled to length 1, rotated at random and stored with one bit per component: the
sign. The inner product of a query with the signs, divided by that of the vector with its own signs,
estimates the cosine without bias, and its error has a known spread. A vector is compared in full only
if the upper end of its error range reaches the query's ``k``-th best score so far.

Vectors and queries are packed in blocks, and each block of queries meets each block of vectors. What
a task keeps is the best ``k`` of its queries. A bounded number of query blocks is broadcast; a larger
set is dealt out, so that every task takes one part of the queries and one of the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldvein.llm.sizes import bound_batches
from goldvein.session import cut_lineage

BLOCK, QUERY_BLOCK = 4096, 1024
#: Bytes of queries that are broadcast at once, or taken by one task.
MOST_QUERY_BYTES = 32_000_000
#: Standard deviations of the estimate's error that a vector is given; one in 700 lies beyond three on the far side.
SPREAD = 3.0
INDEXED = "length int, ids binary, vectors binary, signs binary, own binary"


@lru_cache(maxsize=4)
def rotation(length: int) -> np.ndarray:
    """A random rotation, the same one in every task."""
    return np.linalg.qr(np.random.default_rng(length).normal(size=(length, length)))[0]


def unit(x: np.ndarray) -> np.ndarray:
    """Rows of non-zero finite vectors, scaled to length 1."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def packed(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, ids and unit vectors of blocks of at most ``rows`` vectors of one length."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            own = batch.filter(pa.array(lengths == length))
            x = unit(own["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
            ids = own["id"].to_numpy()
            for at in range(0, len(ids), rows):
                yield length, ids[at : at + rows], x[at : at + rows]


def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors with their codes: packed signs and the inner product with them."""
    for length, ids, x in packed(batches, BLOCK):
        turned = x @ rotation(length)
        own = np.abs(turned).sum(axis=1) / length**0.5
        parts = [ids, x, np.packbits(turned > 0, axis=1), own]
        yield pa.RecordBatch.from_arrays(
            [pa.array([length], pa.int32()), *[pa.array([p.tobytes()], pa.binary()) for p in parts]],
            ["length", "ids", "vectors", "signs", "own"],
        )


def query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of queries, each named by its content."""
    for length, ids, x in packed(batches, QUERY_BLOCK):
        yield pa.RecordBatch.from_arrays(
            [pa.array([length], pa.int32()), pa.array([ids.tobytes()], pa.binary()), pa.array([x.tobytes()], pa.binary())],
            ["q_length", "q_ids", "q_vectors"],
        )


class Best:
    """The best ``k`` vectors found so far for each query of a block."""

    def __init__(self, length: int, ids: bytes, vectors: bytes, k: int):
        self.ids, self.k = np.frombuffer(ids, np.int64), k
        self.x = np.frombuffer(vectors).reshape(-1, length)
        self.turned = (self.x @ rotation(length)).astype(np.float32)
        self.least = np.full(len(self.ids), -np.inf)
        self.query, self.near, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def compare(self, length: int, ids: bytes, vectors: bytes, signs: bytes, own: bytes) -> None:
        """Estimate all cosines with a block, and compare in full where the error range allows a better one."""
        near, x = np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, length)
        bits = np.unpackbits(np.frombuffer(signs, np.uint8).reshape(len(near), -1), axis=1, count=length)
        own = np.frombuffer(own)
        codes = (bits.astype(np.float32) * 2 - 1) / (own * length**0.5).astype(np.float32)[:, None]
        error = (SPREAD * np.sqrt(np.maximum(1 - own**2, 0) / max(length - 1, 1)) / own + 1e-5).astype(np.float32)
        estimate = self.turned @ codes.T
        estimate[self.ids[:, None] == near] = -np.inf
        least = self.least
        if len(near) >= self.k and np.isneginf(least).any():
            low = np.partition(estimate - error, len(near) - self.k, axis=1)[:, len(near) - self.k]
            least = np.maximum(least, low)
        query, at = np.nonzero((estimate + error >= least[:, None].astype(np.float32)) & (estimate > -np.inf))
        for i in range(0, len(query), 1 << 18):
            q, v = query[i : i + (1 << 18)], at[i : i + (1 << 18)]
            self.keep(q, near[v], np.einsum("ij,ij->i", self.x[q], x[v]))

    def keep(self, query: np.ndarray, near: np.ndarray, score: np.ndarray) -> None:
        """Take in scored vectors; of several rows with one id the best counts."""
        query, near = np.concatenate([self.query, query]), np.concatenate([self.near, near])
        score = np.concatenate([self.score, np.clip(score, -1, 1)])
        order = np.lexsort([-score, near, query])
        first = np.ones(len(order), bool)
        first[1:] = (np.diff(query[order]) != 0) | (np.diff(near[order]) != 0)
        order = order[first]
        order = order[np.lexsort([near[order], -score[order], query[order]])]
        starts = np.searchsorted(query[order], np.arange(len(self.ids)))
        rank = np.arange(len(order)) - starts[query[order]]
        order = order[rank < self.k]
        self.query, self.near, self.score = query[order], near[order], score[order]
        last = np.flatnonzero(rank[rank < self.k] == self.k - 1)
        self.least[self.query[last]] = self.score[last]


def searched(k: int):
    """Best ``k`` vectors of every query, over the pairs of blocks that a task receives."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, Best] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                length, *block = (batch[c][row].as_py() for c in ("length", "ids", "vectors", "signs", "own"))
                q_length, ids, vectors = (batch[c][row].as_py() for c in ("q_length", "q_ids", "q_vectors"))
                if length == q_length:
                    if (length, ids) not in best:
                        best[length, ids] = Best(length, ids, vectors, k)
                    best[length, ids].compare(length, *block)
        for found in best.values():
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ids[found.query]), pa.array(found.near), pa.array(found.score)], ["query", "id", "score"]
            )

    return search


def nearest_vectors(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5
) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` vectors with the largest cosine to each query.

    Queries are the rows for which ``is_query`` holds; every row with another id is a candidate. Equal
    scores rank by id, and a query with fewer candidates gets all of them. Rows without an id and
    vectors that are null, empty or zero or hold a null or non-finite component take no part, and
    vectors of different lengths are never compared. Of several query rows with one id the smallest
    vector is searched for. Other columns are not read and may have any name.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    queries = usable.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = cut_lineage(queries.mapInArrow(query_blocks, "q_length int, q_ids binary, q_vectors binary"))
    size = blocks.agg(F.sum(F.length("q_vectors"))).first()[0] or 0
    index = cut_lineage(usable.select("id", "vector").mapInArrow(indexed, INDEXED))
    if size <= MOST_QUERY_BYTES:
        pairs = index.crossJoin(F.broadcast(blocks))
    else:
        pairs = index.hint("shuffle_replicate_nl").crossJoin(blocks.repartition(math.ceil(size / MOST_QUERY_BYTES)))
    found = pairs.mapInArrow(searched(k), "query long, id long, score double")
    best = found.groupBy("query", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")
