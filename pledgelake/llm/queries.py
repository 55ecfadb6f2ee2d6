"""Jobs that run each operator on a full input table with production settings.

The data directory contains `documents.parquet` (`doc_id`, `text`, `source`), `labels.parquet`
(`doc_id`, `quality`, `toxic`), `pages.parquet` (`page_id`, `url`, `html`) and `embeddings.parquet`
(`vec_id`, `embedding`). Jobs that produce files write to `output_dir`, which defaults to the shared
scratch directory, and build their results by reading those files back.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    expr,
    get,
    lit,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from pledgelake.llm import length_buckets, spelling, token_shards, warc
from pledgelake.llm.exact_dedup import DedupStream
from pledgelake.llm.jaccard import cluster_similar_docs
from pledgelake.llm.mixing import MixConfig, plan_mix
from pledgelake.llm.neighbours import find_nearest_neighbours
from pledgelake.llm.quality import fit_quality
from pledgelake.llm.sharding import assign_shards
from pledgelake.llm.simhash import compute_fingerprints, find_hamming_neighbours
from pledgelake.llm.tokens import broadcast_tokenizer
from pledgelake.llm.toxicity import ToxicityModel, fit_toxicity
from pledgelake.llm.vectors import is_finite
from pledgelake.llm.whitening import fit_whitening
from pledgelake.operators.joins import lookup
from pledgelake.operators.lineage import materialize
from pledgelake.policy import DEFAULT_TODAY
from pledgelake.session import new_scratch_folder

TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_copies=2)

# Token ids: the document separator in length buckets, and the default tokenizer's end-of-text.
SEPARATOR_ID = 1
END_OF_TEXT_ID = 50256

# Shorter words have too many near matches that are valid words rather than misspellings.
MIN_VARIANT_LENGTH = 7


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{name}.parquet")


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score every document's quality, using two thirds of the labels as the training split."""
    docs = read_table(spark, data, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_quality(docs, read_table(spark, data, "labels").where(~is_held_out))
    return _predict_held_out(docs, is_held_out, model.score(spark, col("text")))


def train_toxicity_model(spark: SparkSession, data: str) -> ToxicityModel:
    """Train the toxicity model, using four fifths of the labels as the training split."""
    labels = read_table(spark, data, "labels").where(~_toxicity_test_fold())
    return fit_toxicity(read_table(spark, data, "documents"), labels)


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score every document's toxicity with the model from `train_toxicity_model`."""
    score = train_toxicity_model(spark, data).score(spark, col("text"))
    return _predict_held_out(
        read_table(spark, data, "documents"), _toxicity_test_fold(), score
    )


def packed_segments(
    spark: SparkSession, data: str, *, output_dir: str | None = None
) -> DataFrame:
    """Pack all documents into matrices of 2048 token ids per row and return segment locations."""
    output_dir = output_dir or new_scratch_folder(spark, "token-shards")
    docs = read_table(spark, data, "documents")
    token_shards.write_token_shards(
        docs, output_dir, broadcast_tokenizer(spark), END_OF_TEXT_ID
    )
    segments = token_shards.read_segments(spark, output_dir)
    return segments.withColumn("ids_crc32", crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    clusters = cluster_similar_docs(
        read_table(spark, data, "documents"), width=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def archived_pages(
    spark: SparkSession,
    data: str,
    *,
    output_dir: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Write all pages to WARC and return metadata on each record's stored or revisited payload."""
    output_dir = output_dir or new_scratch_folder(spark, "archive")
    warc.write_archive(
        read_table(spark, data, "pages"),
        output_dir,
        datetime.combine(today, time(), UTC),
    )
    records = materialize(
        warc.read_archive(spark, output_dir).selectExpr(
            "page_id",
            "record_type",
            "payload_digest",
            "coalesce(refers_to_id, record_id) AS response_id",
            "bigint(length(payload)) AS stored_bytes",
        )
    )
    responses = records.where("record_type = 'response'").selectExpr(
        "response_id", "page_id AS response_page", "stored_bytes AS payload_bytes"
    )
    return lookup(records, responses.distinct(), "response_id", "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def exact_copies(
    spark: SparkSession, data: str, *, state_dir: str | None = None
) -> DataFrame:
    """Map each document to the row retained by exact text deduplication.

    Reuse `state_dir` to process new files incrementally.
    """
    state_dir = state_dir or new_scratch_folder(spark, "dedup")
    stream = DedupStream(spark, f"{data}/documents.parquet", state_dir)
    stream.catch_up()
    return stream.decisions().withColumnRenamed("digest", "text_sha256")


def document_fingerprints(
    spark: SparkSession, data: str, *, radius: int = 3
) -> DataFrame:
    """Fingerprint each document and count other fingerprints within Hamming distance `radius`."""
    fingerprints = materialize(
        compute_fingerprints(read_table(spark, data, "documents"))
    )
    grouped_neighbours = find_hamming_neighbours(fingerprints, radius).groupBy(
        "fingerprint"
    )
    counts = grouped_neighbours.agg(F.sum(size("neighbours")).alias("near"))
    return lookup(fingerprints, counts, "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(near, 0) AS near_fingerprints"
    )


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Return the number of words each document contributes to `TRAINING_MIX`, including repeats."""
    return plan_mix(read_table(spark, data, "documents"), TRAINING_MIX).selectExpr(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
    )


def bucketed_sequences(
    spark: SparkSession, data: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split all documents into sequences with power-of-two lengths up to 2048."""
    return bucket_documents(read_table(spark, data, "documents"), output_dir)


def bucket_documents(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write `docs` to length buckets and return one row per chunk. Each chunk fills a sequence."""
    spark = docs.sparkSession
    chunks = length_buckets.decompose_documents(
        docs, broadcast_tokenizer(spark), SEPARATOR_ID
    )
    return length_buckets.write_buckets(
        chunks, output_dir or new_scratch_folder(spark, "buckets")
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
    )


def document_shards(
    spark: SparkSession, data: str, *, num_shards: int = 16
) -> DataFrame:
    """Assign all documents to shards balanced by byte size, co-locating identical texts.

    Duplicates are split across adjacent shards only if their combined size exceeds one shard. Null
    text is treated as empty, each duplicate row gets its own slot, and empty input returns no rows.
    """
    content_expr = "binary(coalesce(text, ''))"
    records = materialize(
        read_table(spark, data, "documents").selectExpr(
            "doc_id",
            f"length({content_expr}) + 1L AS size",
            f"crc32({content_expr}) AS text_crc32",
            f"xxhash64({content_expr}) AS key",
        )
    )
    assignments = assign_shards(
        records, num_shards, key=col("key"), identity=col("doc_id"), size=col("size")
    )
    # Shards are balanced by bytes, so a row's assignment after adding a shard is undefined.
    return assignments.selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"
    ).withColumn("grown_shard", lit(None).cast("int"))


def whitened_embeddings(
    spark: SparkSession, data: str, *, num_components: int = 4
) -> DataFrame:
    """Quantize and whiten all embeddings, returning one row per vector and `component`.

    Values are rounded down to units of 1/256, and null or non-finite vectors are dropped. The model
    is fitted on the `n` distinct quantized vectors so that duplicates don't bias it. `deviation` is
    a vector's exact squared distance from their mean times `n` squared, or null on overflow.
    `explained` is the component's explained variance ratio, and `identity_error` is measured on the
    whitened distinct vectors.
    """
    quantized = (
        read_table(spark, data, "embeddings")
        .where(is_finite(col("embedding")))
        .selectExpr(
            "vec_id", "transform(embedding, entry -> floor(256 * double(entry))) AS x"
        )
    )
    distinct_vectors = materialize(quantized.select("x").distinct())
    x = col("x")
    model = fit_whitening(distinct_vectors, x, num_components)
    coordinates = quantized.select(
        "vec_id",
        _squared_deviation(distinct_vectors, model.n).alias("deviation"),
        model.apply(spark, x).alias("y"),
    ).selectExpr("vec_id", "deviation", "posexplode(y) AS (place, whitened)")
    variance_ratios = lit(model.explained.tolist()).cast("array<double>")
    return coordinates.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(variance_ratios, "place").alias("explained"),
        lit(model.identity_error(distinct_vectors, x)).alias("identity_error"),
    )


def spelling_variants(spark: SparkSession, data: str) -> DataFrame:
    """Map each long, recurring word in the documents to its canonical spelling."""
    return find_word_variants(
        spelling.extract_words(read_table(spark, data, "documents"), MIN_VARIANT_LENGTH)
    )


def find_word_variants(words: DataFrame) -> DataFrame:
    """Like `spelling_variants`, but for any DataFrame with one `word` occurrence per row."""
    vocabulary = spelling.count_words(words, min_length=MIN_VARIANT_LENGTH, min_count=2)
    return spelling.group_variants(vocabulary, dominance=10)


def similar_embeddings(
    spark: SparkSession, data: str, *, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find `k` nearest neighbours for each embedding whose id is a multiple of `query_stride`."""
    embeddings = read_table(spark, data, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % query_stride == 0), k
    )


def _squared_deviation(distinct_vectors: DataFrame, n: int) -> Column:
    """Sum (n * x - S)^2 over all dimensions, where S is the sum of the `n` distinct vectors `x`."""
    sums = (
        distinct_vectors.selectExpr("posexplode(x)")
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    sum_literals = ", ".join(
        "NULL" if total is None else f"{total}L" for _, total in sorted(sums)
    )
    diffs = zip_with(
        "x",
        expr(f"array({sum_literals})").cast("array<long>"),
        lambda x, total: try_subtract(try_multiply(coalesce(x, lit(0)), lit(n)), total),
    )
    zero = lit(0).cast("long")
    return aggregate(
        diffs, zero, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test whether `doc_id` hashes to `fold`. Null ids have no label, so are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(True))


def _toxicity_test_fold() -> Column:
    return _in_fold(0, of=5)


def _predict_held_out(docs: DataFrame, is_held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
