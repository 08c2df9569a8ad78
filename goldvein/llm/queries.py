"""The operators applied to the tables of a corpus folder.

Each function takes a session and a folder that holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as Parquet, and returns one row for
each input row: ids, counts and digests that make two runs easy to compare.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.llm import bpe, decontamination, main_text, personal_data, secrets, spans, web_archive
from goldvein.llm import quality as good
from goldvein.llm import toxicity as toxic
from goldvein.llm.near_duplicates import near_duplicates
from goldvein.llm.nearest_vectors import nearest_vectors
from goldvein.llm.periodic_runs import periodic_runs
from goldvein.llm.sizes import bound_batches, broadcast_if_small
from goldvein.llm.vector_duplicates import near_duplicate_vectors
from goldvein.session import checkpoint_root, cut_lineage


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Cross-validation fold of a document, from the CRC-32 of its id's digits."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def with_label(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``docs`` with their ``label``, null where there is none; the higher one counts if there are several."""
    known = labels.groupBy("doc_id").agg(F.max(label).alias("label")).dropna()
    return docs.join(broadcast_if_small(known), "doc_id", "left")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a public byte-level vocabulary and decode it again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = bpe.broadcast_vocabulary(spark, path)
    coded = table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), vocabulary).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; every fifth fold is kept from training."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = with_label(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"), "toxic")
    scored = toxic.toxicity(docs.withColumn("label", F.when(~held_out, F.col("label"))))
    scored = scored.select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    blocks = decontamination.test_set_blocks(table(spark, folder, "benchmark"))
    found = table(spark, folder, "documents").select(
        "doc_id", decontamination.contamination(F.col("text"), blocks).alias("found")
    )
    items = F.col("found.items")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by the similarity of its four-word shingles; one of each group is kept."""
    found = near_duplicates(table(spark, folder, "documents"), width=4)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def span_digests(found: DataFrame, base: str, every: str, kinds: tuple[str, ...], n_base: int) -> DataFrame:
    """Counts per base kind, a digest of the base spans and a list of all spans of each document."""
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col(base), i).alias(f"n_{kinds[i]}") for i in range(n_base)],
        F.sha2(spans.listed(F.col(base), kinds).cast("binary"), 256).alias("base_sha256"),
        spans.listed(F.col(every), kinds).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    found = table(spark, folder, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("found"))
    return span_digests(found, "found.known", "found.all", secrets.KINDS, 3)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    found = personal_data.personal_data(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
    return span_digests(found, "known", "all", personal_data.KINDS, 4)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding by cosine similarity; one of each group is kept."""
    found = near_duplicate_vectors(table(spark, folder, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the folds is kept from training."""
    held_out = fold(F.col("doc_id"), 3) == 1
    docs = cut_lineage(table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), good.text_statistics(F.col("text")).alias("statistics"),
        held_out.alias("held_out"),
    ))
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = good.fit(docs.where(~F.col("held_out")).join(labels, "id"))
    scored = docs.select(F.col("id").alias("doc_id"), "held_out", good.quality(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list what reading them back finds.

    The pages come without capture times; their numbers follow the crawl and stand in as seconds.
    """
    archives = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    start = F.lit(1_700_000_000)
    captured = F.timestamp_seconds(start + F.col("page_id"))
    web_archive.write_archives(table(spark, folder, "pages"), archives, captured)
    return web_archive.capture_index(spark, archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without menus, adverts and the like."""
    pages = table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text.main_text(F.col("html"), main_text.fit(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in ``docs``: how many, the longest one, and digests of all and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.select("*", longest.alias("longest"), F.concat(F.array_join(lines, "\n"), F.when(F.size(lines) > 0, "\n").otherwise("")).alias("lines"))
    length, start, period = F.col("longest")["length"], -F.col("longest")["col2"], -F.col("longest")["col3"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one by cosine similarity."""
    found = nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
