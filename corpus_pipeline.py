"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Every stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. See each stage's operator for how it
handles null or empty text, null ids and duplicate rows. Every stage returns an empty DataFrame
for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgelake.llm import queries
from pledgelake.llm.exact_dedup import drop_exact_duplicates
from pledgelake.llm.jaccard import drop_near_duplicates
from pledgelake.llm.mixing import mix_sources
from pledgelake.llm.toxicity import drop_toxic
from pledgelake.session import new_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source mix."""
    return mix_sources(docs, queries.TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into sequences with power-of-two lengths."""
    return queries.bucket_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet."""
    scratch_dir = new_scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
