"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's word shingles are hashed to a set, and the set to ``CHUNKS`` x
``CHUNK_SYMBOLS`` MinHash symbols. Two signatures that differ in fewer than
``CHUNKS * (ERRORS + 1)`` symbols agree, by the pigeonhole principle, in some
chunk but for at most ``ERRORS`` symbols. Every chunk is therefore indexed once
for each choice of symbols to leave out, and all such pairs meet in a bucket.

Texts with equal sets are merged first. In the buckets a longer sketch discards
pairs that are clearly less similar; the rest is confirmed on the full sets.
Since only groups are wanted, not all pairs are needed. First each document is
compared with its best partner, which connects most copies. Groups that still
have a promising pair between them then form a family, and the sets of a family
are compared in one place, skipping what is already connected, so no link
between groups is lost. Buckets and families with many different texts are cut
into blocks that meet in pairs, each in a task of its own.

Null texts and texts without words have an empty set and are near nothing.
Rows that repeat an id are judged as one document and all returned. Only the id
and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldvein.llm.graph import connected_components, roots
from goldvein.llm.sizes import broadcast_if_small, in_few_parts
from goldvein.session import cut_lineage

CHUNKS, CHUNK_SYMBOLS, ERRORS = 6, 4, 1
SKETCH = 128
#: Shingles of the full sets that one block holds at most, but for a single larger set.
MOST_SHINGLES = 1_000_000
#: Deviations of the sketch's estimate, at the wanted similarity, that a pair may lie below it.
MARGIN = 4
FACTORS = np.random.default_rng(7).integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words, A-Z in lower case.

    Words end at ASCII white space. A text with fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.array([hashes[w] for w in words], np.uint64)
    width = min(width, len(codes))
    total = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        total = (total ^ (total >> np.uint64(31))) * STEP + codes[i : len(codes) - width + 1 + i]
    return np.unique(total * STEP)


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash symbols (32 bits each) of a non-empty set."""
    low = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        part = found[at : at + 4096]
        low = np.minimum(low, ((part ^ (part >> np.uint64(32)))[:, None] * FACTORS).min(axis=0))
    return low >> np.uint64(32)


def index_keys(symbols: np.ndarray) -> list[int]:
    """A key for each chunk and each choice of symbols left out of it."""
    keys = []
    for chunk in range(CHUNKS):
        own = symbols[chunk * CHUNK_SYMBOLS : (chunk + 1) * CHUNK_SYMBOLS]
        for kept in combinations(range(CHUNK_SYMBOLS), CHUNK_SYMBOLS - ERRORS):
            place = bytes([chunk, *kept])
            keys.append(xxhash.xxh3_64_intdigest(place + own[list(kept)].tobytes()) - 2**63)
    return keys


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``n_shingles``, and for non-empty sets ``digest``, ``sketch`` and index ``keys``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, sketches, keys = [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), width, hashes)
                symbols = signature(found) if len(found) else None
                sizes.append(len(found))
                digests.append(None if symbols is None else xxhash.xxh3_128_digest(found.tobytes()))
                sketches.append(None if symbols is None else symbols.astype(np.uint8).tobytes())
                keys.append(None if symbols is None else index_keys(symbols))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "sketch", "keys"],
            )

    return docs.mapInArrow(
        measure, "id long, n_shingles long, digest binary, sketch binary, keys array<long>"
    )


def in_blocks(members: DataFrame, block_size: int, weight: Column | None = None) -> DataFrame:
    """Members (``key``, ``id`` and more) of buckets with several, with the pairs of blocks they take part in.

    ``own`` is a member's block and ``block`` numbers the pair. A bucket of up to ``block_size``
    members is one block, or of up to ``MOST_SHINGLES`` by their ``weight``.
    """
    counts = members.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.lit(0) if weight is None else weight).alias("weight"))
    blocks = F.ceil(F.greatest(F.col("n") / block_size, F.col("weight") / MOST_SHINGLES))
    counts = counts.where("n > 1").select("key", blocks.cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other),
    )
    return (
        members.join(counts, "key").withColumn("own", own)
        .select(*members.columns, "own", F.explode(pairs).alias("block"))
    )


Compare = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def pairs_by_block(members: DataFrame, compare: Compare) -> DataFrame:
    """Pairs ``a``, ``b`` that ``compare`` finds among the rows of each ``key`` and ``block``."""

    def found(rows: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        pairs = [compare(rows.slice(i, j - i)) for i, j in zip([0, *cuts], [*cuts, len(rows)], strict=True) if j - i > 1]
        ends = np.concatenate([np.zeros((2, 0), np.int64), *[np.array(p, np.int64) for p in pairs]], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(ends, axis=1)], ["a", "b"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*rest, batch])
            keys = [rows[c].to_numpy() for c in ("key", "block")]
            cuts = np.flatnonzero((np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0)) + 1
            if len(cuts):
                yield found(rows.slice(0, cuts[-1]), cuts[:-1])
                rows = rows.slice(cuts[-1])
            rest = rows.to_batches()
        if rest:
            yield found(pa.Table.from_batches(rest), np.zeros(0, np.int64))

    dealt = members.repartition("key", "block").sortWithinPartitions("key", "block")
    return dealt.mapInArrow(blocks, "a long, b long").distinct()


def near_by_sketch(least: int, across: bool) -> Compare:
    """Compares the sketches of a bucket: pairs with at least ``least`` equal symbols.

    Gives each row's best partner among the rows before it or, with ``across``, links between the
    groups that have such a pair, as few as connect them.
    """

    def compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, own, groups = (rows[c].to_numpy() for c in ("id", "own", "group"))
        if across and groups.min() == groups.max():
            return ids[:0], ids[:0]
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        split = own.min() != own.max()
        a, b = [], []
        for i in range(1, len(ids)):
            equal = np.count_nonzero(sketch[:i] == sketch[i], axis=1)
            if split:
                equal[own[:i] == own[i]] = 0
            if across:
                near = np.unique(groups[:i][(equal >= least) & (groups[:i] != groups[i])])
                a.append(near)
                b.append(np.full(len(near), groups[i]))
            elif equal[best := equal.argmax()] >= least:
                a.append([min(ids[i], ids[best])])
                b.append([max(ids[i], ids[best])])
        if not a:
            return ids[:0], ids[:0]
        a, b = np.concatenate(a), np.concatenate(b)
        return roots(a, b) if across and len(a) else (a, b)

    return compare


def similar_sets(percent: int) -> Compare:
    """Compares the full sets of a family: links between its groups' names, as few as connect what is similar."""

    def compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, own, groups = (rows[c].to_numpy() for c in ("id", "own", "group"))
        names, groups = np.unique(groups, return_inverse=True)
        sets = [np.frombuffer(s, np.uint64) for s in rows["set"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        values, flat = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.zeros(len(values) + 1, bool)
        split = own.min() != own.max()
        a, b = [], []
        for i in range(1, len(ids)):
            small, large = np.minimum(sizes[:i], sizes[i]), np.maximum(sizes[:i], sizes[i])
            open_to = (groups[:i] != groups[i]) & (100 * small >= percent * large)
            if split:
                open_to &= own[:i] != own[i]
            others = np.flatnonzero(open_to)
            if not len(others):
                continue
            mine = flat[starts[i] : starts[i] + sizes[i]]
            held[mine] = True
            counts = sizes[others]
            at = np.cumsum(counts) - counts
            places = np.arange(counts.sum()) + np.repeat(starts[others] - at, counts)
            shared = np.add.reduceat(held[flat[places]].astype(np.int64), at)
            held[mine] = False
            for j in others[100 * shared >= percent * (counts + sizes[i] - shared)]:
                if groups[j] != groups[i]:
                    a.append(names[groups[i]])
                    b.append(names[groups[j]])
                    groups[groups == groups[j]] = groups[i]
        return np.array(a, np.int64), np.array(b, np.int64)

    return compare


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have a Jaccard similarity of at least ``percent`` per cent."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        def test(x: pa.Scalar, y: pa.Scalar) -> bool:
            a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * shared >= percent * (len(a) + len(b) - shared)

        return pa.array([test(x, y) for x, y in zip(left, right, strict=True)], pa.bool_())

    side = lambda name: sets.select(F.col("id").alias(name), F.col("set").alias(f"{name}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("a_set", "b_set")).select("a", "b")


def shingle_sets(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id`` and ``set`` (sorted hashes as bytes) of the texts with the given ids."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(t.as_py(), width, hashes).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], ["id", "set"])

    wanted = texts.join(broadcast_if_small(ids), "id", "left_semi")
    return cut_lineage(wanted.mapInArrow(hashed, "id long, set binary").dropDuplicates(["id"]))


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``id`` and ``group``) after joining those that ``links`` connect, each under its smallest name."""
    wider = connected_components(links).withColumnRenamed("id", "group")
    found = groups.join(broadcast_if_small(wider), "group", "left")
    return found.select("id", F.coalesce("component", "group").alias("group"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    block_size: int = 4096,
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component``, the smallest id of its group.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` per cent; groups are what such links connect.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    share = percent / 100
    least = int(SKETCH * share - MARGIN * (SKETCH * share * (1 - share)) ** 0.5)
    prints = cut_lineage(fingerprints(texts, width))
    classes = prints.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.first("keys").alias("keys"),
        F.first("n_shingles").alias("n_shingles"),
    )
    classes = cut_lineage(classes)
    total = classes.count()
    classes = in_few_parts(classes, total)
    buckets = in_blocks(classes.select(F.explode("keys").alias("key"), "id"), block_size)
    buckets = cut_lineage(in_few_parts(buckets, total))
    members = buckets.join(classes.select("id", "sketch"), "id")

    best = pairs_by_block(members.withColumn("group", F.col("id")), near_by_sketch(least, across=False))
    best = cut_lineage(in_few_parts(best, total))
    ids = best.select(F.col("a").alias("id")).union(best.select("b")).distinct()
    links = confirmed(best, shingle_sets(texts, ids, width), percent)
    groups = cut_lineage(merged(classes.select("id", F.col("id").alias("group")), links))

    near = pairs_by_block(members.join(groups, "id"), near_by_sketch(least, across=True))
    families = connected_components(near).select(F.col("id").alias("group"), F.col("component").alias("key"))
    relatives = groups.join(families, "group").join(classes.select("id", "n_shingles"), "id")
    relatives = cut_lineage(in_few_parts(relatives, total))
    blocks = in_blocks(relatives, block_size // 2, F.col("n_shingles")).drop("n_shingles")
    sets = shingle_sets(texts, relatives.select("id"), width)
    more = pairs_by_block(blocks.join(sets, "id"), similar_sets(percent))
    groups = merged(groups, more)
    by_class = classes.select("digest", "id").join(groups, "id").select("digest", F.col("group").alias("component"))
    return prints.join(by_class, "digest", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
