"""Rows and passages that an operator might lose: repeated ids, self-closed elements, tables sorted by class, long texts.

All texts and pages in this file are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from goldvein.llm import spans, toxicity, web_archive
from goldvein.llm.main_text import TOKEN
from goldvein.session import checkpoint_root


def test_a_page_id_with_two_payloads_keeps_both(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a.b/1", "shared"), (1, "http://a.b/2", "only here"), (2, "http://a.b/3", "shared")],
        "page_id long, url string, html string",
    )
    folder = f"{tmp_path}/archives"
    web_archive.write_archives(pages, folder, F.timestamp_seconds(F.col("page_id")))
    assert "only here" in "".join(r.value for r in spark.read.text(folder).collect())
    kinds = sorted((r.id, r.record_type) for r in web_archive.capture_index(spark, folder).collect())
    assert kinds == [(1, "response"), (1, "revisit"), (2, "response")]


def test_a_self_closed_drawing_ends_where_it_closes():
    pieces = lambda html: [m["text"] for m in TOKEN.finditer(html) if m["text"]]
    assert pieces('<svg class="x"/>first<svg><path d="M0"/>drawn</svg>second') == ["first", "second"]


def test_the_curve_is_fitted_on_both_classes_of_a_sorted_table(spark, monkeypatch):
    seen = []
    fit = toxicity.fit_logistic
    monkeypatch.setattr(toxicity, "fit_logistic", lambda x, y: seen.append(set(y)) or fit(x, y))
    rows = [(i, f"{'vile scum' if i >= 300 else 'kind words'} number{i} again", int(i >= 300)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").coalesce(1)
    toxicity.toxicity(docs, calibration_rows=40)
    assert seen == [{0, 1}]


def test_many_matches_in_one_text_keep_their_offsets(spark):
    words = [f"a{i}@b" for i in range(3000)]
    text = " ".join(words)
    found = spark.createDataFrame([(text,)], "t string").select(spans.find(F.col("t"), "a[0-9]+@b", 0).alias("s")).first().s
    assert [text[s.start : s.end] for s in found] == words == [s.value for s in found]
