"""Near-duplicate document clustering using an exact Jaccard self-join on word shingles.

This is a grouped prefix join (Bouros, Ge and Mamoulis, 2012). Sets with the same size and prefix
pass or fail every filter together, so they are collapsed into a group. Pairs of groups that share
a prefix shingle are filtered by size and position, and only then expanded and verified.

Since the output is connected components, pairs that are already connected need no verification.
The first pass compares each group with one leader per shingle, which connects a cluster of
near-duplicates in linear time. The second pass checks every candidate pair that still spans two
components, so there are no false negatives. Candidates are joined to their texts only if they pass
a filter on compact bitmaps of the two sets.

Texts made up entirely of common passages still produce a quadratic number of candidates. These are
generated in tiles and cost one bitmap comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    struct,
    xxhash64,
)

from pledgelake.llm import words
from pledgelake.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    evaluate_once,
    filter_by_keep_flag,
    row_key,
    session_settings,
)
from pledgelake.llm.memory import releasing
from pledgelake.llm.shingles import compute_shingle_prefixes, compute_shingle_sets
from pledgelake.operators.audiences import meetings
from pledgelake.operators.components import connected_components
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.lineage import materialize, materialize_with_metrics

# Size and positional filters between a posting and its `partner`.
_POSITIONAL_FILTER = "size <= partner.reach AND partner.size <= reach"


def cluster_similar_docs(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns `row_key`, `doc_id`, `n_shingles`, `component_id` and `first` for each input row.

    A text's shingle set is its distinct n-grams of `width` words, or a single shingle if the text
    is shorter. Words are split on ASCII whitespace, and only A-Z are lowercased. Two texts are
    linked if their Jaccard similarity, computed exactly on 64-bit shingle hashes, is at least
    `threshold`. Null or blank texts match nothing. Any two texts must fit in a task's memory.

    `component_id` is the smallest `doc_id` in the connected component, and `first` flags that row
    and its duplicates. Null IDs sort last. Rows that share an ID are separate documents. Empty
    input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"need width >= 1 and 0 < threshold <= 1, got {width} and {threshold}"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        shingled_docs = materialize(
            compute_shingle_prefixes(docs, width, threshold_ratio, block_bytes)
        )
        shingle_sets = materialize(
            shingled_docs.where("set_digest IS NOT NULL")
            .groupBy(
                "set_digest",
                struct("n_shingles", "skipped", "prefix").alias("signature"),
            )
            .agg(
                F.min("row").alias("node"),
                expr(
                    "min(struct(row_key.doc_id IS NULL AS nameless, row_key)) AS head"
                ),
            )
            .withColumn("group", xxhash64("signature"))
        )
        non_empty_docs = shingled_docs.where("set_digest IS NOT NULL")

        leader_pairs = _apply_bitmap_filter(
            _pair_with_leaders(shingle_sets, threshold_ratio),
            non_empty_docs,
            threshold_ratio,
        )
        verified_leader_pairs = materialize(
            _verified(leader_pairs, non_empty_docs, width, threshold_ratio)
        )
        shingle_sets = _merged(
            shingle_sets.withColumn("component", col("node")), verified_leader_pairs
        )
        unverified_pairs = _find_cross_component_pairs(
            shingle_sets, threshold_ratio
        ).join(verified_leader_pairs, ["a", "b"], "left_anti")
        remaining_pairs, metrics = materialize_with_metrics(
            _apply_bitmap_filter(unverified_pairs, non_empty_docs, threshold_ratio),
            pairs="count(*)",
        )
        if metrics["pairs"]:
            verified_pairs = _verified(
                remaining_pairs, non_empty_docs, width, threshold_ratio
            )
            shingle_sets = _merged(
                shingle_sets,
                materialize(
                    verified_pairs.selectExpr("one AS a", "other AS b", "linked")
                ),
            )

    representatives = shingle_sets.groupBy("component").agg(
        F.min("head")["row_key"].alias("head")
    )
    representative_by_set = lookup(
        shingle_sets.select("set_digest", "component"), representatives, "component"
    )
    empty_docs = shingled_docs.where("set_digest IS NULL").withColumn(
        "head", col("row_key")
    )
    return union_all(
        [empty_docs, lookup(shingled_docs, representative_by_set, "set_digest")]
    ).selectExpr(
        "row_key",
        "row_key.doc_id",
        "n_shingles",
        "head.doc_id AS component_id",
        "head = row_key AS first",
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest `doc_id` in each cluster from `cluster_similar_docs`."""
    clusters = cluster_similar_docs(docs, width=width, threshold=threshold)
    return filter_by_keep_flag(
        docs, row_key("text"), clusters.select("row_key", "first")
    )


def _build_postings(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index: one row per group and prefix `shingle`, with `size` and `reach`.

    If this is the first shingle two sets share, their overlap is bounded by the remaining suffix of
    either. `reach` is the largest partner size for which this set's suffix can meet the threshold.
    """
    passthrough_cols = [column for column in groups.columns if column != "signature"]
    numerator = threshold.numerator
    denominator = threshold.denominator
    return groups.selectExpr(
        *passthrough_cols,
        "signature.n_shingles AS size",
        "signature.skipped",
        "posexplode(signature.prefix) AS (place, shingle)",
    ).selectExpr(
        *passthrough_cols,
        "shingle",
        "size",
        f"(size - skipped - place) * {numerator + denominator} DIV {numerator} - size AS reach",
    )


def _pair_with_leaders(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the first set in its group and with the leader of each prefix shingle.

    The leader comes from the group with the largest fraction of its set remaining after that
    shingle, since it is the most likely to match others.
    """
    groups = shingle_sets.groupBy("group", "signature").agg(
        F.min("node").alias("first")
    )
    postings = _build_postings(groups, threshold)
    leaders = (
        postings.groupBy("shingle")
        .agg(
            expr("max(struct(reach / size, first, size, reach)) AS partner"),
            count("*").alias("groups"),
        )
        .where("groups > 1")
    )
    group_leaders = (
        lookup(postings, leaders, "shingle")
        .where(_POSITIONAL_FILTER)
        .select("group", "partner.first")
    )
    group_partners = group_leaders.union(groups.select("group", "first")).distinct()
    return (
        lookup(shingle_sets.select("group", "node"), group_partners, "group")
        .where("node <> first")
        .selectExpr("least(node, first) AS a", "greatest(node, first) AS b")
        .distinct()
    )


def _find_cross_component_pairs(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs `a`, `b` that pass the filters and span two components, `one` and `other`.

    Postings in a shingle's largest component are never joined with each other. Postings that are
    incompatible with every set size for their shingle are pruned before the join.
    """
    members = shingle_sets.selectExpr(
        "struct(component, group) AS part", "node", "signature"
    )
    postings = _build_postings(members.drop("node").distinct(), threshold)
    cross_component_shingles = (
        postings.groupBy("shingle", "part.component")
        .agg(
            *map(
                expr, ("count(*) AS parts", "min(size) AS size", "max(reach) AS reach")
            )
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("components"),
            expr("max(struct(parts, component)).component AS largest"),
            expr("struct(min(size) AS size, max(reach) AS reach) AS partner"),
        )
        .where("components > 1")
    )
    candidate_postings = materialize(
        lookup(postings, cross_component_shingles, "shingle")
        .where(_POSITIONAL_FILTER)
        .selectExpr(
            "shingle", "part", "size", "reach", "part.component = largest AS inside"
        )
    )
    partners = candidate_postings.selectExpr(
        "shingle", "struct(part, size, reach, inside) AS b"
    )
    pairs = (
        meetings(candidate_postings.where("NOT inside"), partners, "shingle")
        .withColumnRenamed("b", "partner")
        .where(
            f"(partner.inside OR part.component < partner.part.component) AND {_POSITIONAL_FILTER}"
        )
        .selectExpr("part AS one", "partner.part AS other")
        .distinct()
    )
    for side in ("one", "other"):
        pairs = lookup(
            pairs, members.selectExpr(f"part AS {side}", f"node AS {side}_node"), side
        )
    return pairs.selectExpr(
        "least(one_node, other_node) AS a",
        "greatest(one_node, other_node) AS b",
        "one.component AS one",
        "other.component AS other",
    )


def _apply_bitmap_filter(
    pairs: DataFrame, shingled_docs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop pairs `a`, `b` whose bitmap Hamming distance is too large to meet the threshold."""
    with_bitmaps = pairs
    for side in "ab":
        side_bitmaps = shingled_docs.selectExpr(
            f"row AS {side}", f"n_shingles AS n_{side}", f"bitmap AS bits_{side}"
        )
        with_bitmaps = lookup(with_bitmaps, side_bitmaps, side)
    # XOR-fold both bitmaps to the smaller one's size. Words that fold together are `width` apart.
    folded_word = "aggregate(sequence(at, size(bits) - 1, width), 0L, (word, next) -> word ^ bits[next])"
    hamming_distance = f"aggregate(sequence(0, width - 1), 0L, (sum, at) -> sum + bit_count({folded_word}))"
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        with_bitmaps.selectExpr("*", "least(size(bits_a), size(bits_b)) AS width")
        .withColumn("bits", evaluate_once(concat("bits_a", "bits_b")))
        .where(
            f"{hamming_distance} * {denominator + numerator} <= (n_a + n_b) * {denominator - numerator}"
        )
        .select(pairs.columns)
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Add a `linked` column: whether the texts of rows `a` and `b` meet the Jaccard threshold."""

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(words.lookup_sorted(left, right)[1])
        return overlap >= threshold * (len(left) + len(right) - overlap)

    @arrow_udf("boolean")
    @releasing
    def is_similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            left_sets, right_sets = (
                compute_shingle_sets(pa.chunked_array([side]), width) for side in batch
            )
            yield pa.array(map(meets_threshold, left_sets, right_sets), pa.bool_())

    with_texts = pairs
    for side in "ab":
        side_texts = texts.selectExpr(f"row AS {side}", f"text AS text_{side}")
        with_texts = lookup(with_texts, side_texts, side)
    return with_texts.select(
        *pairs.columns, is_similar("text_a", "text_b").alias("linked")
    )


def _merged(shingle_sets: DataFrame, verified_pairs: DataFrame) -> DataFrame:
    """Merge components `a` and `b` of each `linked` pair and return the relabelled sets."""
    component_mapping = connected_components(verified_pairs.where("linked")).toDF(
        "component", "merged"
    )
    return materialize(
        lookup(shingle_sets, component_mapping, "component", "left")
        .withColumn("component", coalesce("merged", "component"))
        .drop("merged")
    )
