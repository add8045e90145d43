"""Corpus jobs over a folder of tables, each as a digest of its operator's full output."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.llm import (
    decontamination,
    exact_duplicates,
    language,
    near_duplicates,
    packing,
    personal_data,
    ranked_search,
    repeated_passages,
    secrets,
    sharding,
    token_files,
    toxicity,
)
from tsforge.llm.encoder import tokenizer_file
from tsforge.llm.spans import joined
from tsforge.session import checkpoint_root


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def _remainder(divisor: int) -> Column:
    """Remainder of the checksum of a document's id, which deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds of five."""
    labels = read(spark, data_dir, "labels").where(_remainder(5) != 0)
    scored = toxicity.score_toxicity(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_words")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which exact copy of each document stays."""
    return exact_duplicates.exact_duplicate_groups(read(spark, data_dir, "documents"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside benchmark passages of ten words, and the items they come from."""
    found = decontamination.benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    hits = F.size("removed").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the documents into sequence files and describe each from what was written."""
    root = checkpoint_root(spark)
    folder = f"{root if ':' in root else 'file://' + root}/tsforge/tokens-{uuid.uuid4().hex}"
    files = token_files.write_token_files(read(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_file_digests(files, folder)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three folds of four."""
    docs = read(spark, data_dir, "documents")
    found = language.identify_languages(docs, docs.where(_remainder(4) != 2))
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_components(read(spark, data_dir, "documents"))


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    found_kinds = F.transform("known", lambda s: s["kind"])
    counts = [F.size(F.filter(found_kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return _span_report(personal_data.find_personal_data(read(spark, data_dir, "documents")), personal_data.KINDS[:4])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document."""
    return _span_report(secrets.find_secrets(read(spark, data_dir, "documents")), secrets.KINDS[:3])


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the passage of 50 words."""
    cut = repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a seeded shuffle over eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.deal_into_shards(docs, ties=["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
