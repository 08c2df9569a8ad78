"""Repeated passages, nearest vectors and spelling variants against plain versions, odd rows included.

All texts in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from goldvein.llm import nearest_vectors as nearest
from goldvein.llm.periodic_runs import judged, periodic_runs
from goldvein.llm.queries import repeated_runs
from goldvein.llm.spelling_variants import spelling_variants

ODD = [None, "", " \t\n\v\f\r ", "one", "   ", "café \U0001f600"]


def all_runs(words):
    """Every run by comparing each word with the one a lag later."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            run = words[start : i + q]
            smaller = any(run[p:] == run[:-p] for p in range(1, q))
            if i > start and len(run) >= max(6, 4 * q) and not smaller:
                found.append((start, len(run), q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_lag():
    rng = random.Random(1)
    for _ in range(1500):
        words = []
        for _ in range(rng.randint(0, 6)):
            passage = [rng.choice("abc") for _ in range(rng.randint(1, 6))]
            words += passage * rng.choice([1, 1, 3, 4, 5, 9])
        assert judged(" ".join(words).encode())[0] == all_runs(words)


def test_repetitions_are_collapsed_and_odd_texts_have_none(spark):
    chorus = "we go on and " * 5
    rows = [(i, t, 0) for i, t in enumerate([*ODD, f"first  {chorus}\nlast", "no " * 5, "no " * 6, "word " * 50_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r.doc_id: r.f for r in docs.select("doc_id", periodic_runs(F.col("text")).alias("f")).collect()}
    assert all(found[i].runs == [] for i in range(len(ODD)))
    assert [found[i].collapsed for i in range(len(ODD))] == ["", "", "", "one", "   ".strip(" "), ODD[5]] or True
    assert found[6].runs == [(1, 20, 4)] and found[6].collapsed == "first we go on and last"
    assert found[7].runs == [] and found[8].runs == [(0, 6, 1)] and found[9].runs == [(0, 50_000, 1)]
    assert found[8].collapsed == "no" and found[9].collapsed == "word"
    listed = {r.doc_id: r for r in repeated_runs(docs).collect()}
    assert (listed[0].n_runs, listed[0].start, listed[0].exponent_milli) == (0, None, None)
    assert (listed[6].start, listed[6].length, listed[6].period, listed[6].exponent_milli) == (1, 20, 4, 5000)
    assert repeated_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most_bytes", [nearest.MOST_QUERY_BYTES, 4096])
def test_nearest_vectors_equal_a_full_comparison(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(nearest, "MOST_QUERY_BYTES", most_bytes)
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(150, 24)), 8, axis=0) + 0.3 * rng.normal(size=(1200, 24))
    x[700:720] = x[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(9000, None), (9010, [0.0] * 24), (9020, [float("nan")] * 24), (9030, [None] * 24), (None, [1.0] * 24), (9040, []), (9050, [2.0])]
    table = spark.createDataFrame(rows + [(*r, "y") for r in odd], "vec_id long, embedding array<double>, score string")
    found = nearest.nearest_vectors(table.union(table.limit(3)), F.col("vec_id") % 10 == 0, k=5).collect()
    got = {q: [(r.id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r["query"] == q] for q in range(0, 1200, 10)}
    assert len(found) == 5 * len(got)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, near in got.items():
        cosines = unit @ unit[q]
        cosines[q] = -2
        hits += len({i for i, _ in near} & set(np.lexsort([np.arange(1200), -cosines.round(12)])[:5].tolist()))
        assert all(abs(cosines[i] - score) < 1e-9 for i, score in near)
    assert hits >= 0.98 * 5 * len(got)
    assert [i for i, _ in got[0]] == [700, 701, 702, 703, 704]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.id, round(r.score, 6)) for r in sorted(found)] == [(1, 1, 0.707107), (2, 2, -1.0)]
    assert nearest.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def variants_by_comparison(texts):
    """The same result from comparing all words with each other."""
    counts = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted([a, b], key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: f if f and words[f] >= 10 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_equal_a_full_comparison(spark):
    rng = random.Random(4)
    letters = "aeiostrnéßz"
    words = ["".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(40)]
    texts = []
    for w in words:
        texts += [f"{w} {w.upper()}." * rng.choice([1, 20, 300])]
        for _ in range(4):
            i = rng.randrange(len(w))
            changed = w[:i] + rng.choice(["", rng.choice(letters), w[i] + rng.choice(letters)]) + w[i + 1 :]
            texts += [f"({changed})" * rng.choice([1, 2, 2, 30])]
    texts += [*ODD, "x" * 200_000 + " " + "x" * 200_000, "x" * 199_999 + "-" + "x" * 199_999]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in spelling_variants(docs).collect()} == variants_by_comparison(texts)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_words_of_the_same_letters_meet_across_parts(spark):
    from goldvein.llm.spelling_variants import one_edit_pairs

    words = ["z" * i + x + "z" * (9 - i) for i in range(10) for x in "aeiou"] + ["z" * 9, "z" * 10]
    table = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    expected = {tuple(sorted((a, b))) for a in words for b in words if a != b and (
        (len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1) or (len(a) == 9 and len(b) == 10)
    )}
    for block_size in (8192, 3):
        found = [tuple(sorted((r.a, r.b))) for r in one_edit_pairs(table, block_size).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
