"""Spelling variants: words of a corpus that one edit turns into a much more common word.

Two words that differ by one inserted, deleted or replaced letter have letter counts whose squared
distance is at most two. The distances of a whole block of words come from one matrix product of
their counts; close pairs of equal or neighbouring length are then compared letter by letter.

Which words share a block also follows from the counts. One edit touches at most two letters, so of
four groups of letters at least two keep their counts. Every word is therefore filed once for each two
groups, under the counts of their letters, and no pair can be missed. Blocks with very many words are
cut into parts that meet in pairs, each pair in a place of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldvein.llm.sizes import bound_batches, broadcast_if_small
from goldvein.session import cut_lineage

#: A-Z, a-z and U+00C0 to U+00FF in UTF-8.
WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
GROUPS, GROUP_LETTERS = 4, 8
PAIRS = list(combinations(range(GROUPS), 2))
#: Column of each Latin-1 letter in the counts. Letters from the most to the least common go to the
#: groups in turn; letters with accents share the columns left over.
COLUMNS = np.zeros(256, np.int64)
for _rank, _letter in enumerate(b"etaoinshrdlcumwfgypbvkjxqz"):
    COLUMNS[_letter] = _rank % GROUPS * GROUP_LETTERS + _rank // GROUPS
COLUMNS[0xC0:] = np.array([15, 23, 31])[np.arange(64) % 3]
FACTORS = np.random.default_rng(3).integers(1, 2**63, GROUP_LETTERS * 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TILE = 256
FILED = "key long, word string, n long, own int, first int, second int"


class Letters:
    """Words as Latin-1 letters in one array, with the counts of their letters."""

    def __init__(self, words: list[str]):
        coded = [w.encode("latin-1") for w in words]
        self.flat = np.frombuffer(b"".join(coded), np.uint8)
        self.lengths = np.array([len(w) for w in coded], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        width = GROUPS * GROUP_LETTERS
        places = np.repeat(np.arange(len(coded)) * width, self.lengths) + COLUMNS[self.flat]
        self.counts = np.bincount(places, minlength=len(coded) * width).reshape(-1, width)

    def keys(self) -> np.ndarray:
        """A key for each two groups, from the counts of their letters; its last three bits number the two."""
        parts = self.counts.reshape(-1, GROUPS, GROUP_LETTERS).astype(np.uint64)
        keys = []
        for number, (a, b) in enumerate(PAIRS):
            mixed = (np.concatenate([parts[:, a], parts[:, b]], axis=1) + np.uint64(1)) * FACTORS
            mixed = ((mixed ^ (mixed >> np.uint64(29))) * FACTORS[::-1]).sum(axis=1, dtype=np.uint64)
            keys.append((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(3) << np.uint64(3) | np.uint64(number))
        return np.stack(keys, axis=1).astype(np.int64)

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether one edit turns each word ``a`` into ``b``, which is as long or one letter longer."""
        found = np.zeros(len(a), bool)
        for length in np.unique(self.lengths[a]).tolist():
            own = np.flatnonzero(self.lengths[a] == length)
            for part in np.array_split(own, len(own) * length // 4_000_000 + 1):
                letters = np.arange(length)
                left, right = self.starts[a[part]][:, None] + letters, self.starts[b[part]][:, None] + letters
                longer = self.lengths[b[part]] > length
                differs = self.flat[left] != self.flat[right]
                found[part] = ~longer & (differs.sum(axis=1) == 1)
                if longer.any():
                    ahead = differs[longer]
                    behind = (self.flat[left[longer]] != self.flat[right[longer] + 1])[:, ::-1]
                    same = [np.where(d.any(axis=1), d.argmax(axis=1), length) for d in (ahead, behind)]
                    found[part[longer]] = same[0] + same[1] >= length
        return found


def word_counts(texts: DataFrame, text_col: str, least_letters: int) -> DataFrame:
    """``word`` (A-Z in lower case) and ``n`` of all words with at least ``least_letters`` letters."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            long = [(w, n) for w, n in counts.items() if len(w) - w.count(b"\xc3") >= least_letters]
            counts.clear()
            words = pa.array([w for w, _ in long], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                counts.update(WORD.findall((text.as_py() or b"").lower()))
                if len(counts) > 500_000:
                    yield rows()
        yield rows()

    parts = texts.select(F.col(text_col).alias("text")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def filed(words: DataFrame, block_size: int) -> DataFrame:
    """Every word under each of its keys; crowded keys are cut into parts, and ``first`` and ``second`` name two that meet."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                keys = Letters(part["word"].to_pylist()).keys()
                ends = np.arange(len(keys) + 1, dtype=np.int32) * len(PAIRS)
                lists = pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([part["word"], part["n"], lists], ["word", "n", "keys"])

    rows = words.mapInArrow(keyed, "word string, n long, keys array<long>").select(F.explode("keys").alias("key"), "word", "n")
    crowded = rows.groupBy("key").count().where(F.col("count") > block_size)
    crowded = cut_lineage(crowded.select("key", F.ceil(F.col("count") / block_size).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    dealt = rows.join(broadcast_if_small(crowded), "key", "left").select("key", "word", "n", parts.alias("parts"), own.alias("own"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return dealt.select("key", "word", "n", "own", others.alias("other")).select(
        "key", "word", "n", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")
    )


def near_in_blocks(rows: pa.Table) -> pa.RecordBatch:
    """Pairs one edit apart among words that share a key and a pair of parts; ``rows`` is sorted by both."""
    key, own, first, second = (rows[c].to_numpy() for c in ("key", "own", "first", "second"))
    letters = Letters(rows["word"].to_pylist())
    change = (np.diff(key) != 0) | (np.diff(first) != 0) | (np.diff(second) != 0)
    block = np.concatenate([[0], np.cumsum(change)])
    # Equal or neighbouring lengths of one block lie at most one apart on this line, and no two blocks do.
    line = block * (letters.lengths.max() + 2) + letters.lengths
    order = np.argsort(line, kind="stable")
    line, exact = line[order], np.float32 if letters.lengths.max() < 2000 else np.float64
    counts = letters.counts[order].astype(exact)
    squares = (counts**2).sum(axis=1)
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(order), TILE):
        low = slice(at, at + TILE)
        end = np.searchsorted(line, line[low][-1] + 1, "right")
        for other in range(at, end, 16 * TILE):
            high = slice(other, min(end, other + 16 * TILE))
            distances = squares[low, None] + squares[high] - 2 * (counts[low] @ counts[high].T)
            i, j = np.nonzero(distances <= 2)
            i, j = i + at, j + other
            near = (i < j) & (line[j] - line[i] <= 1)
            found.append(np.stack([order[i[near]], order[j[near]]]))
    a, b = np.concatenate(found, axis=1)
    meet = (first[a] == second[a]) | (own[a] != own[b])
    a, b = a[meet], b[meet]
    edit = letters.one_edit(a, b)
    a, b = a[edit], b[edit]
    # Words that share several keys are paired under the first of them.
    same = (letters.counts[a] == letters.counts[b]).reshape(-1, GROUPS, GROUP_LETTERS).all(axis=2)
    shared = np.stack([same[:, x] & same[:, y] for x, y in PAIRS], axis=1)
    once = shared.argmax(axis=1) == key[a] & 7
    a, b = a[once], b[once]
    ends = [(rows["word"].take(pa.array(i)).combine_chunks(), rows["n"].take(pa.array(i)).combine_chunks()) for i in (a, b)]
    return pa.RecordBatch.from_arrays([*ends[0], *ends[1]], ["a", "n_a", "b", "n_b"])


def one_edit_pairs(words: DataFrame, block_size: int = 8192) -> DataFrame:
    """Each pair of ``word`` one edit apart once, as ``a`` and ``b`` with their counts ``n_a`` and ``n_b``."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size < 20_000 or not batch.num_rows:
                continue
            rows = pa.Table.from_batches(waiting)
            last = [rows[c][size - 1].as_py() for c in ("key", "first", "second")]
            open_block = np.ones(size, bool)
            for c, value in zip(("key", "first", "second"), last, strict=True):
                open_block &= rows[c].to_numpy() == value
            whole = size - int(open_block.sum())
            if whole:
                yield near_in_blocks(rows.slice(0, whole))
            waiting, size = rows.slice(whole).to_batches(), size - whole
        if size:
            yield near_in_blocks(pa.Table.from_batches(waiting))

    blocks = filed(words, block_size).repartition("key", "first", "second")
    return blocks.sortWithinPartitions("key", "first", "second").mapInArrow(compared, "a string, n_a long, b string, n_b long")


def followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to. Every step doubles the distance covered."""
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(broadcast_if_small(beyond), "root", "left")
        reached = cut_lineage(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not reached.agg(F.max("moved")).first()[0]:
            return reached.select("word", "root")
        reached = reached.drop("moved")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2, times: int = 10
) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of the corpus.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case; those with at
    least ``least_letters`` letters and ``least_count`` occurrences are returned. ``n_near`` counts the
    words one edit away. ``form`` is the most common of them (of equally common ones the first in
    code-point order) if it occurs at least ``times`` as often as the word, and ``root`` the word that
    its forms finally lead to, the word itself without one. Null and empty texts hold no words. Only
    the text column is read; the others may have any name.
    """
    bound_batches(docs.sparkSession)
    words = cut_lineage(word_counts(docs, text_col, least_letters).where(F.col("n") >= least_count))
    pairs = one_edit_pairs(words)
    ends = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("n_b").alias("near_n"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("word"), F.col("n_a").alias("near_n"), F.col("a").alias("near")),
    ))
    best = pairs.select(ends.alias("end")).select("end.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    is_form = -F.col("best.rank") >= F.col("n") * times
    judged = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    ))
    roots = followed(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
