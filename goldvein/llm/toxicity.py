"""Toxicity scores from two character models, one of toxic and one of ordinary documents.

Both are Kneser-Ney models of how words are spelled. Their highest order is
counted per class, over the words' document frequencies; below it both back off
to one shared model of continuation counts, so a rare or unseen expression gets
the same smoothing from either and only evidence separates them.

An expression (a word) is judged by the difference of its log-likelihoods under
the two models, divided by its length. A document is described by its most
toxic expression and by the length-normalised difference over its whole text; a
logistic curve, fitted on labelled documents that the counts did not use, turns
both into a probability.

Each n-gram keeps counts of its own, under its 64-bit key, in tables that grow
with the corpus and are joined by Spark. What an n-gram at the end of the letters
read so far adds to a word's difference is worked out once for each n-gram that
occurs. The most common of these figures are sent to the executors; words that
hold a rarer n-gram get its figure by a join.
Null and empty texts hold no expression and get the score of zero evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldvein.session import cut_lineage

ORDER = 6
DISCOUNT = 0.75
#: Likelihood of a character that nothing is known about.
UNKNOWN = 1e-3
#: Odd 64-bit multiplier of the rolling hash, and the number that undoes it.
ROLL = np.uint64(0x9E3779B97F4A7C15)
UNROLL = np.uint64(pow(int(ROLL), -1, 1 << 64))
START, END = "\x02", "\x03"
WORD = re.compile(r"\w+")
#: Texts and words that are judged together, and words whose figures a task remembers.
TEXTS_AT_ONCE, WORDS_AT_ONCE, KNOWN_WORDS = 500, 10_000, 300_000
#: Different words that a task counts or spells before it hands on the sums.
WORDS_COUNTED, WORDS_SPELLED = 200_000, 50_000
#: N-grams whose figures are sent to the executors, 16 bytes each; the others are joined.
COMMON_GRAMS = 2_000_000


def words_of(text: str | None) -> list[str]:
    """Lower-case words of a text."""
    return WORD.findall((text or "").lower())


def spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Word number and place in the word of each character, and hashes of the 0 to ORDER
    characters that end there; only those that fit into the word (place + 1) have a meaning."""
    text = "".join(f"{START}{w}{END}" for w in words)
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(code)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = [np.zeros_like(code), code]
    for _ in range(ORDER - 1):
        keys.append(before(keys[-1]) * ROLL + code)
    return word, place, keys


def before(keys: np.ndarray) -> np.ndarray:
    """The value at the character before each."""
    return np.concatenate([keys[:1], keys[:-1]])


def endings(place: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Hash of the longest n-gram, of up to ORDER characters, that ends at each character of a word."""
    gram = keys[ORDER].copy()
    for order in range(1, ORDER):
        short = place == order - 1
        gram[short] = keys[order][short]
    return gram


def word_counts(docs: DataFrame) -> DataFrame:
    """Ordinary, toxic and all documents that hold each word, from columns ``text`` and ``label``."""

    def rows(seen: dict[int | None, Counter]) -> pa.RecordBatch:
        words = list(set().union(*seen.values()))
        ordinary, toxic, other = ([seen[y][w] for w in words] for y in (0, 1, None))
        return pa.RecordBatch.from_pydict({
            "word": pa.array(words, pa.string()),
            "ordinary": pa.array(ordinary, pa.int64()),
            "toxic": pa.array(toxic, pa.int64()),
            "documents": pa.array(map(sum, zip(ordinary, toxic, other, strict=True)), pa.int64()),
        })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter(), None: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
                seen[label if label is None else int(label == 1)].update(set(words_of(text.as_py())))
                if sum(map(len, seen.values())) > WORDS_COUNTED:
                    yield rows(seen)
                    seen = {y: Counter() for y in seen}
        yield rows(seen)

    found = docs.select("text", "label").mapInArrow(count, "word string, ordinary long, toxic long, documents long")
    return found.groupBy("word").agg(*[F.sum(c).alias(c) for c in COUNTS])


COUNTS = ("ordinary", "toxic", "documents")
#: An n-gram, the characters before its last, its end without the first character, and the same two of that end.
GRAM = ("gram", "history", "shorter", "shorter_history", "shortest")


def gram_counts(words: DataFrame) -> DataFrame:
    """Distinct n-grams of 2 to ORDER characters with their parts and counts.

    ``by_class`` marks those that are the longest at some character of a word.
    """

    def count(part: pa.Table) -> Iterator[pa.RecordBatch]:
        word, place, keys = spelled(part["word"].to_pylist())
        weights = [part[c].to_numpy()[word] for c in COUNTS]
        for order in range(2, ORDER + 1):
            at = np.flatnonzero(place >= order - 1)
            gram, first, same = np.unique(keys[order][at], return_index=True, return_inverse=True)
            first = at[first]
            letters = [keys[1][first - back] for back in (order - 1, order - 2, 0)]
            yield pa.RecordBatch.from_pydict(
                {
                    "size": pa.array(np.full(len(gram), order, np.int32)),
                    "by_class": pa.array((place[first] == order - 1) | (order == ORDER)),
                }
                | {"gram": pa.array(gram.view(np.int64)), "letters": pa.array(packed(letters))}
                | {
                    k: pa.array(np.bincount(same, w[at], len(gram)).astype(np.int64))
                    for k, w in zip(COUNTS, weights, strict=True)
                }
            )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= WORDS_SPELLED:
                yield from count(pa.Table.from_batches(held))
                held = []
        if any(b.num_rows for b in held):
            yield from count(pa.Table.from_batches(held))

    columns = lambda *names: ", ".join(["size int, by_class boolean", *[f"{c} long" for c in (*names, *COUNTS)]])
    found = words.mapInArrow(gather, columns("gram", "letters")).groupBy("size", "by_class", "gram", "letters")
    return found.agg(*[F.sum(c).alias(c) for c in COUNTS]).mapInArrow(with_parts, columns(*GRAM))


def packed(letters: list[np.ndarray]) -> np.ndarray:
    """First, second and last character of n-grams in one number each, 21 bits a character."""
    first, second, last = (c.astype(np.int64) for c in letters)
    return first << 42 | second << 21 | last


def with_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the n-grams' parts, from the rolling hash without the characters that the parts lack.

    Worked out after the n-grams are summed, so that only one key of each is shuffled.
    """
    powers = np.array([pow(int(ROLL), n, 1 << 64) for n in range(ORDER)], np.uint64)
    for batch in batches:
        gram, letters = (batch[c].to_numpy().view(np.uint64) for c in ("gram", "letters"))
        first, second, last = (letters >> np.uint64(n) & np.uint64((1 << 21) - 1) for n in (42, 21, 0))
        size = batch["size"].to_numpy()
        history, shorter = (gram - last) * UNROLL, gram - first * powers[size - 1]
        parts = gram, history, shorter, history - first * powers[size - 2], shorter - second * powers[size - 2]
        yield pa.RecordBatch.from_pydict(
            {c: batch[c] for c in ("size", "by_class")}
            | {c: pa.array(v.view(np.int64)) for c, v in zip(GRAM, parts, strict=True)}
            | {c: batch[c] for c in COUNTS}
        )


def smoothed(count: Column, total: Column, kinds: Column, lower: Column) -> Column:
    """Kneser-Ney likelihood of an n-gram's last character; ``lower`` where its history is unknown."""
    seen = F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * lower
    return F.when(total > 0, seen / total).otherwise(lower)


def shared_likelihoods(grams: DataFrame) -> DataFrame:
    """Likelihood of the last character of each n-gram of 1 to ORDER - 1 characters, in the shared model.

    A shorter n-gram counts once for each different labelled n-gram that it ends.
    """
    labelled = F.when(F.col("ordinary") + F.col("toxic") > 0, 1).otherwise(0)
    counts = grams.groupBy((F.col("size") - 1).alias("size"), "shorter", "shorter_history", "shortest").agg(
        F.sum(labelled).alias("n")
    )
    histories = counts.groupBy("shorter_history").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).alias("kinds")
    )
    counts = cut_lineage(counts.join(histories, "shorter_history"))
    value = lambda lower: smoothed(F.col("n"), F.col("total"), F.col("kinds"), lower).alias("lower")
    found = cut_lineage(counts.where("size = 1").select("shorter", value(F.lit(UNKNOWN))))
    every = found
    for size in range(2, ORDER):
        ends = found.select(F.col("shorter").alias("shortest"), F.col("lower").alias("end"))
        longer = counts.where(F.col("size") == size).join(ends, "shortest")
        found = cut_lineage(longer.select("shorter", value(F.col("end"))))
        every = every.unionByName(found)
    return every


def gram_differences(grams: DataFrame) -> DataFrame:
    """Toxic minus ordinary log-likelihood (``difference``) that each longest n-gram adds to a word."""
    own = grams.where("by_class")
    sums = [F.sum(c).alias(f"{c}_total") for c in ("ordinary", "toxic")]
    kinds = [F.sum(F.when(F.col(c) > 0, 1).otherwise(0)).alias(f"{c}_kinds") for c in ("ordinary", "toxic")]
    rows = own.join(own.groupBy("history").agg(*sums, *kinds), "history").join(shared_likelihoods(grams), "shorter")
    ordinary, toxic = (
        F.log(smoothed(F.col(c), F.col(f"{c}_total"), F.col(f"{c}_kinds"), F.col("lower")) + 1e-12)
        for c in ("ordinary", "toxic")
    )
    return rows.select("gram", "documents", (toxic - ordinary).alias("difference"))


@dataclass
class CommonGrams:
    """Differences of the most common n-grams, in the order of their keys."""

    keys: np.ndarray
    values: np.ndarray

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word number, n-gram and difference for each character of the words; NaN for a rarer n-gram."""
        word, place, keys = spelled(words)
        inner = place > 0
        word, gram = word[inner], endings(place, keys)[inner]
        at = np.searchsorted(self.keys, gram)
        at[at == len(self.keys)] = 0
        known = self.keys[at] == gram if len(self.keys) else np.zeros(len(gram), bool)
        values = np.full(len(gram), np.nan)
        values[known] = self.values[at[known]]
        return word, gram, values

    def differences(self, words: list[str]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each word; NaN where it holds a rarer n-gram."""
        word, _, values = self.look_up(words)
        return np.bincount(word, values, len(words))

    def figures(self, texts: list[str | None], known: dict[str, float]) -> Iterator[tuple[float, float, int, list[str]]]:
        """Per text: the normalised difference of its most toxic word, the sum of all differences,
        the length they are spread over, and the words left out because they hold a rarer n-gram.

        ``known`` remembers the differences of words between calls.
        """
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            found = [words_of(t) for t in texts[at : at + TEXTS_AT_ONCE]]
            if len(known) > KNOWN_WORDS:
                known.clear()
            fresh = [w for w in set().union(*found) if w not in known]
            for first in range(0, len(fresh), WORDS_AT_ONCE):
                part = fresh[first : first + WORDS_AT_ONCE]
                known.update(zip(part, self.differences(part).tolist(), strict=True))
            for words in found:
                length, rare = sum(map(len, words)) + len(words), []
                own = [known[w] for w in words]
                total = sum(own)
                if total != total:
                    rare = [w for w, d in zip(words, own, strict=True) if d != d]
                    words = [w for w, d in zip(words, own, strict=True) if d == d]
                    own = [d for d in own if d == d]
                    total = sum(own)
                top = max((d / (len(w) + 1) for d, w in zip(own, words, strict=True)), default=-np.inf)
                yield top, float(total), length, rare


def common_grams(differences: DataFrame, most: int) -> tuple[Broadcast, DataFrame | None]:
    """The n-grams of the most documents, ``most`` at most, for the executors, and the others if there are any."""
    bits = F.floor(F.log2("documents")).cast("int")
    least, kept = 0, 0
    for row in sorted(differences.groupBy(bits.alias("bits")).count().collect(), reverse=True):
        kept += row["count"]
        if kept > most:
            least = 2 ** (row["bits"] + 1)
            break
    common = differences.where(F.col("documents") >= least).select("gram", "difference").toArrow()
    keys = common["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    sent = differences.sparkSession.sparkContext.broadcast(
        CommonGrams(keys[order], common["difference"].to_numpy()[order])
    )
    return sent, differences.where(F.col("documents") < least) if least else None


def rare_words(measured: DataFrame, common: Broadcast, others: DataFrame) -> DataFrame:
    """Per document, highest normalised difference and sum of differences of the words in ``rare``."""

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                word, gram, values = common.value.look_up(batch["word"].to_pylist())
                unknown = np.isnan(values)
                part = np.bincount(word, np.where(unknown, 0, values), batch.num_rows)
                yield pa.RecordBatch.from_pydict({
                    "word": batch["word"].take(pa.array(word[unknown])),
                    "part": pa.array(part[word[unknown]]),
                    "gram": pa.array(gram[unknown].view(np.int64)),
                })

    held = measured.select("doc_id", F.explode("rare").alias("word"))
    parts = held.select("word").distinct().mapInArrow(missing, "word string, part double, gram long")
    judged = parts.join(others, "gram").groupBy("word").agg((F.max("part") + F.sum("difference")).alias("own"))
    return held.join(judged, "word").groupBy("doc_id").agg(
        F.max(F.col("own") / (F.length("word") + 1)).alias("rare_top"), F.sum("own").alias("rare_total")
    )


def figures(docs: DataFrame, differences: DataFrame, most: int = COMMON_GRAMS) -> DataFrame:
    """``docs`` without their texts, with the normalised differences of the most toxic word (``expression``)
    and of the whole text (``whole``)."""
    common, others = common_grams(differences, most)

    @F.arrow_udf("top double, total double, length long, rare array<string>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for texts in batches:
            top, total, length, rare = zip(*common.value.figures(texts.to_pylist(), known), strict=True)
            yield pa.StructArray.from_arrays(
                [pa.array(top), pa.array(total), pa.array(length, pa.int64()), pa.array(rare, pa.list_(pa.string()))],
                ["top", "total", "length", "rare"],
            )

    kept = [c for c in docs.columns if c != "text"]
    measured = cut_lineage(docs.select(*kept, measure(F.col("text")).alias("m")).select(*kept, "m.*"))
    top, total = F.col("top"), F.col("total")
    if others is not None:
        measured = measured.join(rare_words(measured, common, others), "doc_id", "left")
        top, total = F.greatest("top", "rare_top"), F.col("total") + F.coalesce("rare_total", F.lit(0.0))
    holds = F.col("length") > 0
    return measured.select(
        *kept,
        F.when(holds, top).otherwise(0.0).alias("expression"),
        F.when(holds, total / F.col("length")).otherwise(0.0).alias("whole"),
    )


def fit_logistic(figures: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Intercept and weights of a ridge-penalised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(figures)), figures])
    penalty = np.diag([1e-6, *[ridge] * figures.shape[1]])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + penalty @ weights
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + penalty, gradient)
        weights -= step * min(1, 3 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def toxicity(docs: DataFrame, calibration_rows: int = 20_000) -> DataFrame:
    """Probability (``score``), 0 to 1, that each document is toxic; its text is left out.

    ``docs`` has a unique ``doc_id``, ``text`` and ``label``: 1 for toxic, 0 for ordinary, null for unknown.
    A quarter of the labelled texts, chosen by their hash so that copies stay together, is kept from
    the counts; at most ``calibration_rows`` of it, spread over the table by their ids, fit the logistic
    curve.
    """
    docs = docs.withColumn("kept", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    counted = docs.select("text", F.when(~F.col("kept"), F.col("label")).alias("label"))
    grams = cut_lineage(gram_counts(word_counts(counted)))
    found = figures(docs, cut_lineage(gram_differences(grams)))
    held = (
        found.where(F.col("kept") & F.col("label").isNotNull())
        .orderBy(F.xxhash64("doc_id")).limit(calibration_rows).select("expression", "whole", "label").toPandas()
    )
    if held["label"].nunique() == 2:
        weights = fit_logistic(held[["expression", "whole"]].to_numpy(), held["label"].to_numpy())
    else:
        weights = np.array([-4.0, 2.0, 0.0])
    start, expression, whole = map(float, weights)
    evidence = start + expression * F.col("expression") + whole * F.col("whole")
    return found.withColumn("score", 1 / (1 + F.exp(-evidence))).drop("kept", "expression", "whole")
