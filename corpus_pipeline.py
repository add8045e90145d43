"""Cleans a corpus and packs it into training sequences.

Each stage takes the documents its predecessor kept, and is written as Parquet
before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.llm.decontamination import without_benchmark
from tsforge.llm.encoder import tokenizer_file
from tsforge.llm.exact_duplicates import without_exact_copies
from tsforge.llm.near_duplicates import without_near_copies
from tsforge.llm.packing import pack_documents
from tsforge.llm.toxicity import without_toxic
from tsforge.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learned from the labelled ones."""
    return without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group linked by similar word shingles."""
    return without_near_copies(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages they share with the benchmark."""
    cut = without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every remaining document in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result places each piece in a sequence."""
    folder = f"{checkpoint_root(spark)}/tsforge/corpus-{uuid.uuid4().hex}"
    path = f"{data_dir}/documents.parquet"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, spark.read.parquet(path), data_dir).write.parquet(path := f"{folder}/{i}")
    return spark.read.parquet(path)
