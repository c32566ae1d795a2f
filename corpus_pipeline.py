"""Cleans the stored documents and encodes them for training.

Every stage takes what its predecessor kept and returns documents again; the
last one returns their pieces. Each result is written as Parquet before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirewatch.llm.decontamination import without_benchmark
from wirewatch.llm.pieces import default_model, encode_texts, read_vocabulary
from wirewatch.llm.secret_scan import mask_secrets
from wirewatch.llm.simhash import keep_one_per_component
from wirewatch.llm.toxicity import without_toxic
from wirewatch.session import store_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic."""
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group of near-copies."""
    return keep_one_per_component(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return mask_secrets(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as pieces, with their next best segmentations."""
    return encode_texts(docs, read_vocabulary(default_model()))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
