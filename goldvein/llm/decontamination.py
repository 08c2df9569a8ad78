"""Finding passages of test sets in documents.

Texts are reduced to lower-case words of ASCII letters, digits and non-ASCII
characters. Every run of ``window`` words of a test item (the whole item if it
is shorter) becomes a pattern of one Aho-Corasick automaton, and one scan of a
document's normalised text finds all of them. Word positions are mapped back to
character offsets in the original text.

The automaton holds test items only. Their total size is checked: a large test
set is cut into blocks with an automaton each, and every document meets every
block. Null texts have no words; items without words are ignored, those
without an id give hits but are not listed; repeated items count once.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a blank.
NORMAL = {c: chr(c).lower() if chr(c).isalnum() else " " for c in range(128)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])
FOUND_TYPE = "n_words long, hits array<struct<word: long, start: long, end: long>>, items array<string>"


def normal_words(text: str | None) -> list[str]:
    """The normalised words of a text."""
    return [w for w in (text or "").translate(NORMAL).split(" ") if w]


def test_set_blocks(
    items: DataFrame, id_col: str = "item_id", text_col: str = "text", block_chars: int = 8_000_000
) -> list[Broadcast]:
    """The test items as broadcast blocks of about ``block_chars`` characters each."""
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).dropna(subset="text")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + total // block_chars
    block = F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))
    return [
        items.sparkSession.sparkContext.broadcast(
            [tuple(r) for r in rows.where(block == i).distinct().collect()]
        )
        for i in range(n_blocks)
    ]


def automaton(items: list[tuple[str | None, str]], window: int) -> ahocorasick.Automaton | None:
    """Patterns of all items; each carries its number of words and the items that hold it."""
    owners: dict[tuple[str, ...], set[str]] = defaultdict(set)
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[tuple(words[i : i + window])].update([] if item is None else [item])
    if not owners:
        return None
    found = ahocorasick.Automaton()
    for words, ids in owners.items():
        found.add_word(f" {' '.join(words)} ", (len(words), sorted(ids)))
    found.make_automaton()
    return found


def scan(text: str | None, patterns: ahocorasick.Automaton | None) -> dict:
    """Words of the text, the hit ones with their original offsets, and the items found."""
    words = normal_words(text)
    hit: set[int] = set()
    items: set[str] = set()
    starts: list[int] = []
    for end, (length, ids) in patterns.iter(f" {' '.join(words)} ") if patterns and words else ():
        if not starts:
            at = 0
            for word in words:
                starts.append(at)
                at += len(word) + 1
        last = bisect_left(starts, end)
        hit.update(range(last - length, last))
        items.update(ids)
    spans = [m.span() for m in WORD.finditer(text)] if hit else []
    hits = [{"word": i, "start": spans[i][0], "end": spans[i][1]} for i in sorted(hit)]
    return {"n_words": len(words), "hits": hits, "items": sorted(items)}


def contamination(text: Column, blocks: list[Broadcast], window: int = 13) -> Column:
    """Struct of ``n_words``, ``hits`` (word position and character span of each word inside an
    occurring window) and ``items`` (ids of the items found) for each text."""

    def scanner(block: Broadcast) -> Column:
        @F.arrow_udf(FOUND_TYPE)
        def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            patterns = automaton(block.value, window)
            for texts in batches:
                yield pa.array([scan(t.as_py(), patterns) for t in texts], FOUND)

        return found(text)

    return reduce(
        lambda a, b: F.struct(
            a["n_words"].alias("n_words"),
            F.array_sort(F.array_union(a["hits"], b["hits"])).alias("hits"),
            F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
        ),
        map(scanner, blocks),
    )


def is_contaminated(found: Column, min_share: float = 0.05) -> Column:
    """Whether at least ``min_share`` of a document's words lie in passages of the test set."""
    hits = F.size(found["hits"])
    return F.coalesce((hits > 0) & (hits >= F.lit(min_share) * found["n_words"]), F.lit(False))
