"""From raw documents to token ids for language-model training.

``STAGES`` names the steps in order. Each takes the session, the documents left
by the step before and the folder of the corpus tables, and returns a DataFrame.
All but the last return documents with the columns they came with. ``run``
writes the result of each step as Parquet and reads it again for the next, so a
lost executor costs at most the step that runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldvein.llm import bpe, decontamination, queries, secrets, spans, toxicity
from goldvein.llm.near_duplicates import near_duplicates
from goldvein.llm.sizes import broadcast_if_small
from goldvein.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity, learned from the labelled ones, is below one half."""
    labelled = queries.with_label(docs.select("doc_id", "text"), queries.table(spark, folder, "labels"), "toxic")
    toxic = toxicity.toxicity(labelled).where("score >= 0.5").select("doc_id")
    return docs.join(broadcast_if_small(toxic), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    copies = near_duplicates(docs).where("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat the benchmark to a noticeable part."""
    blocks = decontamination.test_set_blocks(queries.table(spark, folder, "benchmark"))
    return docs.where(~decontamination.is_contaminated(decontamination.contamination(F.col("text"), blocks)))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of each secret and ``n_chars`` counted anew."""
    found = docs.select(F.struct("*").alias("doc"), secrets.secrets(F.col("text"))["all"].alias("spans"))
    holds = F.size("spans") > 0
    text = F.when(holds, spans.masked(F.col("doc.text"), F.col("spans"), "[SECRET]")).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.when(holds, F.length(text).cast("long")).otherwise(F.col("doc.n_chars"))}
    return found.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = bpe.broadcast_vocabulary(spark, path)
    coded = docs.select("doc_id", "text", bpe.round_trip(F.col("text"), vocabulary).alias("coded"))
    return coded.select(
        "doc_id",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder; returns the last one's rows."""
    docs = queries.table(spark, folder, "documents")
    kept = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{kept}/{name}")
        docs = spark.read.parquet(f"{kept}/{name}")
    return docs
