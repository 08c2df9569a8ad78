"""Connected components of a large graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm.sizes import in_few_parts
from goldvein.session import cut_lineage


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the given edges, each with the smallest node it reaches over them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def shortened(edges: DataFrame) -> DataFrame:
    """The same components with fewer and shorter links: those of each batch of edges become stars."""

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, root = roots(batch["a"].to_numpy(), batch["b"].to_numpy())
            linked = nodes != root
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(root[linked])], ["a", "b"])

    return edges.mapInArrow(stars, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node in ``edges`` (long ``a``, ``b``).

    Every round points each node and its neighbours at the smallest of them (the large-star and
    small-star steps), until nothing changes; the number of rounds grows with the logarithm of the
    longest path. No neighbourhood is ever gathered in one place. Nulls and self-links are ignored.
    """
    links = shortened(edges.select("a", "b").dropna().where("a <> b"))
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    state = links.agg(*size).first()
    while True:
        rows = 2 * state[0]
        links = in_few_parts(links, rows)
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (
            both.join(low, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        large = in_few_parts(large, rows)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        stars = (
            small.select("a", F.col("low").alias("b"))
            .union(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
        links = cut_lineage(in_few_parts(stars, rows))
        now = links.agg(*size).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
