"""Length-bucketed training sequences that never cross document boundaries and need no padding.

Each document is split according to the binary expansion of its length, and chunks of equal length
form a bucket (Pouransari et al., 2024). A trainer samples each batch from one bucket, using larger
batches for shorter sequences. No step here requires a shuffle.
"""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from pledgelake.llm.tokens import TOKEN_ID_DTYPE, token_ids


def decompose_documents(
    docs: DataFrame, tokenizer: Broadcast, eos_id: int, max_length: int = 2048
) -> DataFrame:
    """Split documents into chunks with `doc_id`, `doc_tokens`, `start`, `length` and binary `ids`.

    Each text is tokenized and terminated with `eos_id`. It yields as many full `max_length` chunks
    as possible, then one chunk per set bit of the remaining length, longest first. A null or empty
    text yields a single chunk containing `eos_id`. Every row is treated as a document, even if its
    `doc_id` is null or duplicated. Empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, got {max_length}")
    shorter_lengths = ", ".join(
        str(max_length >> shift) for shift in range(1, max_length.bit_length())
    )
    chunks_expr = f"""concat(
        transform(array_repeat({max_length}, int(doc_tokens DIV {max_length})),
                  (length, i) -> struct(i * length AS start, length)),
        transform(filter(CAST(array({shorter_lengths}) AS array<int>), length -> doc_tokens & length > 0),
                  length -> struct(doc_tokens & -2 * length AS start, length)))"""
    return (
        docs.select("doc_id", token_ids(tokenizer, col("text"), eos_id).alias("ids"))
        .selectExpr(
            "*", f"int(length(ids) DIV {TOKEN_ID_DTYPE.itemsize}) AS doc_tokens"
        )
        .selectExpr("*", f"inline({chunks_expr})")
        .selectExpr(
            "doc_id",
            *(
                f"bigint({name}) AS {name}"
                for name in ("doc_tokens", "start", "length")
            ),
            f"substring(ids, start * {TOKEN_ID_DTYPE.itemsize} + 1, length * {TOKEN_ID_DTYPE.itemsize}) AS ids",
        )
    )


def write_buckets(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write chunks as sequences to a new directory, partitioned by `length`, and read them back.

    `sequence_id` is unique but not consecutive. Writing it out keeps it stable across task retries.
    """
    sequences = chunks.withColumn("sequence_id", monotonically_increasing_id())
    sequences.write.parquet(output_dir, partitionBy="length", compression="zstd")
    return chunks.sparkSession.read.schema(sequences.schema).parquet(output_dir)
