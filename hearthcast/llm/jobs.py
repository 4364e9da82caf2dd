"""Corpus jobs: each applies one operator to the whole tables of a data folder."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.decontaminate import benchmark_passages
from hearthcast.llm.exact_dedup import exact_copies
from hearthcast.llm.language_id import predict_language, train_language_model
from hearthcast.llm.line_dedup import drop_repeated_lines
from hearthcast.llm.mixing import mix_sources
from hearthcast.llm.near_dedup import near_copies
from hearthcast.llm.token_counts import count_tokens
from hearthcast.llm.toxicity import score_toxicity, train_toxicity_model
from hearthcast.llm.warc import read_archives, write_archives
from hearthcast.session import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in three documents or more, dropped from all but one of them."""
    kept = drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", "line_report.n_lines", "line_report.n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_text_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which document of each group stays."""
    return exact_copies(table(spark, data_dir, "documents"))


def near_text_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ in three bits or fewer."""
    return near_copies(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and those items."""
    found = benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )


def _id_remainder(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    model = train_language_model(docs, ~held_out)
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of sources weighing 5, 2 and 1 in turn."""
    mixed = mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of each document, and whether they are over ``limit``.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; the environment variable TOKENIZER_DIR names it by default.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(table(spark, data_dir, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages in a new folder under the shared checkpoint folder, and lists the records found there."""
    folder = f"{checkpoint_dir(spark)}/page-archives-{uuid4().hex}"
    write_archives(table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of them is held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(_id_remainder(5) == 0, F.lit(False))
    model = train_toxicity_model(docs, table(spark, data_dir, "labels"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
