"""Spark helpers shared by the operators: row keys, labelled samples and session settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    broadcast,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from pledgelake.operators.joins import lookup
from pledgelake.operators.lineage import materialize, materialize_with_metrics
from pledgelake.operators.screens import KeyBloomFilter

# For steps whose output is written to storage: deletes their shuffle files immediately instead of
# waiting for the next JVM garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with `df`'s lowercased column names."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def row_key(*content_cols: Column | str) -> Column:
    """Build a key that identifies a document row without including its text.

    The hash of `content_cols` distinguishes rows with a duplicate or null `doc_id`. The key is a
    struct, so it is never null and works as a null-safe join key. Duplicate rows have equal keys.
    """
    return struct(
        F.expr("bigint(doc_id) AS doc_id"), xxhash64(*content_cols).alias("content")
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so Spark doesn't recompute it in later filters."""
    return explode(array(expr))


def filter_by_keep_flag(
    docs: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Return one row of `docs` for each `key` flagged to keep.

    `keep_flags` holds each row's key and flag. Most rows are kept and have a unique key, so they
    bypass the shuffle.
    """
    key_col = get_unused_column_name(docs, "row_key")
    dropped_or_duplicate_keys = materialize(
        keep_flags.toDF(key_col, "kept")
        .groupBy(key_col)
        .agg(F.expr("bool_or(kept) AS kept"), F.expr("count(*) AS rows"))
        .where("NOT kept OR rows > 1")
    )
    keyed_docs = docs.withColumn(key_col, evaluate_once(key))
    needs_check = KeyBloomFilter(dropped_or_duplicate_keys.select(key_col)).may_hold(
        col(key_col)
    )
    checked_docs = keyed_docs.where(needs_check).join(
        dropped_or_duplicate_keys.where("NOT kept").select(key_col),
        key_col,
        "left_anti",
    )
    return (
        keyed_docs.where(~needs_check)
        .drop(key_col)
        .union(checked_docs.dropDuplicates([key_col]).drop(key_col))
    )


def replicate_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate rows of `docs` according to `copy_counts`, which holds each row's `key` and count.

    Rows that share a key are represented by one of them. Each distinct count gets a Bloom filter of
    its keys, so a row that matches exactly one filter gets its count without a shuffle. The others
    fall back to a join, as most rows do once a count has enough keys to saturate its filter.
    """
    key_col = get_unused_column_name(docs, "row_key")
    copies_col = get_unused_column_name(docs, "copies")
    counts_by_key, metrics = materialize_with_metrics(
        copy_counts.toDF(key_col, copies_col)
        .groupBy(key_col)
        .agg(
            F.expr(f"int(sum({copies_col})) AS {copies_col}"),
            F.expr("count(*) > 1 AS shared"),
        ),
        numbers=f"collect_set(if(shared, NULL, {copies_col}))",
    )

    def might_match(condition: str) -> Column:
        return KeyBloomFilter(counts_by_key.where(condition).select(key_col)).may_hold(
            col(key_col)
        )

    keyed_docs = docs.withColumn(key_col, evaluate_once(key))
    maybe_duplicate = might_match("shared")
    candidate_counts = array(
        *(when(might_match(f"{copies_col} = {n}"), n) for n in metrics["numbers"])
    )
    unique_docs = keyed_docs.where(~maybe_duplicate).withColumn(
        copies_col, evaluate_once(candidate_counts.cast("array<int>"))
    )
    is_unambiguous = array_min(copies_col).eqNullSafe(array_max(copies_col))
    deduplicated_docs = keyed_docs.where(maybe_duplicate).dropDuplicates([key_col])
    joined_docs = (
        unique_docs.where(~is_unambiguous)
        .drop(copies_col)
        .union(deduplicated_docs)
        .join(counts_by_key.drop("shared"), key_col)
    )
    return (
        unique_docs.where(is_unambiguous)
        .withColumn(copies_col, array_max(copies_col))
        .drop(key_col)
        .union(joined_docs.drop(key_col))
        .withColumn(copies_col, explode(array_repeat(lit(0), col(copies_col))))
        .drop(copies_col)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled documents by hash, returning `doc_id`, `label` and `text`.

    Null labels and labels without a matching document are ignored. A duplicated `doc_id` yields
    one example, with its highest label and its first text in sort order.
    """
    sampled_labels = (
        labels.where(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(label_col).cast("int") > 0).cast("int").alias("label"))
        .transform(lookup, docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
