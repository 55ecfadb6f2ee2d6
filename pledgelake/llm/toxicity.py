"""Toxicity filter using sparse logistic regression over hashed word n-grams and skip-grams.

The optimizer is FTRL-proximal (McMahan et al., 2013). Per-feature learning rates let it learn a
rare slur from a few examples, and L1 regularization keeps uninformative features at exactly zero,
so the model is small enough to broadcast.

Training runs on shards in parallel. After each epoch, the per-feature state updates are summed
across shards. L1 is applied to the sums, so evidence spread over several shards still counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod

from pledgelake.llm import words
from pledgelake.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    sample_labelled_docs,
    session_settings,
)
from pledgelake.llm.memory import configure_arrow_batch_size, releasing
from pledgelake.operators.lineage import materialize

# Word offsets for each feature type: unigrams, bigrams, and pairs that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))

# A feature is a 32-bit hash whose lowest bit marks a pair. Every text has feature 0, the bias.
_BIAS_FEATURE = np.zeros(1, np.uint32)

# Scoring prefilters features on this many leading bits, using a table that fits in CPU cache.
_FILTER_BITS = 20

# Fixed-point resolution of state updates, which makes their sum independent of order.
_UNIT = 2.0**-32


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters.

    A feature's learning rate is `alpha / (beta + norm of its past gradients)`. Features are binary,
    but pairs are scaled by `pair_value`, so a word that predicts the label alone is preferred to
    the many pairs containing it. A feature is tracked only if it occurs in at least `min_examples`
    toxic examples, and often enough to exceed the `l1` threshold.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    epochs: int = 6
    pair_value: float = 0.25
    min_examples: int = 2

    def weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + norm) / self.alpha + self.l2)


class _FtrlState(NamedTuple):
    """Per-feature value, example count, and FTRL accumulators z (`pull`) and n (`squares`)."""

    values: np.ndarray
    examples: np.ndarray
    pull: np.ndarray
    squares: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model storing nonzero weights and their features, in ascending feature order."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the full text is toxic (bias only if null or empty)."""
        configure_arrow_batch_size(spark)
        model_bc = spark.sparkContext.broadcast((self.features, self.weights))

        @arrow_udf("double")
        @releasing
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features, weights = model_bc.value
            for texts in words.iter_text_slices(batches):
                yield pa.array(_sigmoid(_compute_margins(texts, features, weights)))

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    learner: FtrlConfig = FtrlConfig(),
    max_examples: int = 100_000,
    shards: int = 8,
    max_features: int = 4_000_000,
) -> ToxicityModel:
    """Train on `labels.toxic` using a hash sample of at most `max_examples` labelled documents.

    Each task holds one shard in memory. Raises ValueError if there are more than `max_features`
    candidate features; increase `l1` to reduce them. With no examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        examples = materialize(
            sample_labelled_docs(docs, labels, "toxic", max_examples)
        )
        features = _select_candidate_features(
            examples.where("label = 1"), learner, max_features
        )
        encoded = materialize(
            examples.select("doc_id", "label", _feature_indices(spark, features))
        )
        occurrences = encoded.selectExpr("explode(places) AS place", "1 AS examples")
        (example_counts,) = _sum_by_index(occurrences, len(features))
        values = np.where(features & 1, learner.pair_value, 1.0)
        state = _FtrlState(values, example_counts, *np.zeros((2, len(features))))
        sharded = encoded.withColumn("shard", pmod(F.hash("doc_id"), lit(shards)))
        for epoch in range(learner.epochs):
            state = _run_epoch(
                sharded.repartitionById(shards, "shard"), state, learner, epoch
            )
    weights = learner.weights(state.pull, np.sqrt(state.squares)) * values
    return ToxicityModel(features[weights != 0], weights[weights != 0])


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns and avoiding a shuffle.

    A model with no features keeps every row. Empty input gives empty output.
    """
    if not len(model.features):
        return docs
    return docs.where(model.score(docs.sparkSession, col("text")) < threshold)


def extract_feature_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct features of each text, in ascending order."""
    by_type = [
        words.group_by_row(features, rows, len(texts))
        for features, rows in _extract_features(texts)
    ]
    return [
        words.distinct(np.concatenate(parts)) for parts in zip(*by_type, strict=True)
    ]


def _select_candidate_features(
    toxic_docs: DataFrame, learner: FtrlConfig, max_features: int
) -> np.ndarray:
    """Return the bias and the features to track, sorted, based on counts across all shards."""

    @arrow_udf("array<int>")
    @releasing
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in words.iter_text_slices(batches):
            yield words.to_list_array(extract_feature_sets(texts), np.int32)

    # While a weight is zero, each example changes z by less than the feature's value per epoch.
    z_bound = (
        f"count * {learner.epochs} * if(feature & 1 = 1, {learner.pair_value!r}D, 1D)"
    )
    candidates = (
        toxic_docs.select(explode(featurize("text")).alias("feature"))
        .groupBy("feature")
        .count()
        .where(f"count >= {learner.min_examples} AND {z_bound} > {learner.l1!r}D")
        .select("feature")
        .limit(max_features + 1)
        .toArrow()
    )
    if candidates.num_rows > max_features:
        raise ValueError(
            f"more than {max_features} features could get a weight; raise l1"
        )
    return np.union1d(_BIAS_FEATURE, candidates["feature"].to_numpy().view(np.uint32))


def _feature_indices(spark: SparkSession, features: np.ndarray) -> Column:
    """Return a `places` column with the indices of the `features` present in each row's text."""
    features_bc = spark.sparkContext.broadcast(features)

    @arrow_udf("array<int>")
    @releasing
    def lookup_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in words.iter_text_slices(batches):
            indices = (
                words.lookup_sorted(hashes, features_bc.value)[1]
                for hashes in extract_feature_sets(texts)
            )
            yield words.to_list_array(
                [idx.astype(np.int32) for idx in indices], np.int32
            )

    return lookup_indices("text").alias("places")


def _run_epoch(
    examples: DataFrame, state: _FtrlState, learner: FtrlConfig, epoch: int
) -> _FtrlState:
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    @releasing
    def train_shard(shard: pa.Table) -> pa.Table:
        order = np.random.default_rng(epoch).permutation(shard.num_rows)
        shard = shard.take(pc.sort_indices(shard["doc_id"]).take(order))
        ends = np.cumsum(pc.list_value_length(shard["places"]))
        indices = np.split(pc.list_flatten(shard["places"]).to_numpy(), ends[:-1])
        seen, *deltas = _train_on_shard(
            indices, shard["label"].to_numpy(), state_bc.value, learner
        )
        delta_z, delta_n = np.rint(np.divide(deltas, _UNIT)).astype(np.int64)
        return pa.table({"place": seen, "pull": delta_z, "squares": delta_n})

    shards = examples.groupBy("shard")
    deltas = shards.applyInArrow(train_shard, "place long, pull long, squares long")
    delta_z, delta_n = _sum_by_index(deltas, len(state.pull)) * _UNIT
    state_bc.destroy()
    return state._replace(pull=state.pull + delta_z, squares=state.squares + delta_n)


def _train_on_shard(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    state: _FtrlState,
    learner: FtrlConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one pass over a shard and return its feature indices and their z and n deltas.

    If every shard corrected the full error, the summed updates would overshoot. Each shard thus
    assumes the others behave alike: it scales updates by each feature's global-to-local example
    ratio, then returns only its own share. With one shard this is the published FTRL update.
    """
    local_counts = np.bincount(np.concatenate(examples), minlength=len(state.pull))
    scales = state.examples / np.maximum(local_counts, 1)
    z, n = state.pull.copy(), state.squares.copy()
    for indices, label in zip(examples, labels, strict=True):
        active = indices.astype(np.intp)
        value = state.values[active]
        scale = scales[active]
        norm = np.sqrt(n[active])
        weights = learner.weights(z[active], norm)
        gradient = (_sigmoid(weights @ value) - label) * value
        n[active] = new_n = n[active] + scale * gradient**2
        z[active] += (
            scale * gradient - (np.sqrt(new_n) - norm) / learner.alpha * weights
        )
    seen = np.flatnonzero(local_counts)
    deltas = (z - state.pull, n - state.squares)
    return seen, *(delta[seen] / scales[seen] for delta in deltas)


def _sum_by_index(df: DataFrame, num_features: int) -> np.ndarray:
    """Group by `place`, the first column, and sum each remaining column into a dense array."""
    summed = df.groupBy("place").sum(*df.columns[1:]).toArrow()
    sums = np.zeros((summed.num_columns - 1, num_features))
    sums[:, summed["place"].to_numpy()] = [
        column.to_numpy() for column in summed.columns[1:]
    ]
    return sums


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature hashes and their row indices for each feature type, including duplicates."""
    yield np.repeat(_BIAS_FEATURE, len(texts)), np.arange(len(texts))
    encoded = words.encode_words(
        pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+")
    )
    hashes = words.hash_strings(encoded.vocabulary)[encoded.codes]
    for offsets in NGRAM_OFFSETS:
        ngrams, rows = words.hash_ngrams(hashes, encoded.rows, offsets)
        yield (ngrams >> np.uint64(33)).astype(np.uint32) << 1 | (
            len(offsets) > 1
        ), rows


def _compute_margins(
    texts: pa.Array, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    shift = 32 - _FILTER_BITS
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[features >> shift] = True
    hits = []
    for hashes, rows in _extract_features(texts):
        is_candidate = prefix_filter[hashes >> shift]
        found, indices = words.lookup_sorted(hashes[is_candidate], features)
        hits.append(rows[is_candidate][found] << 32 | indices)
    rows, indices = np.divmod(words.distinct(np.concatenate(hits)), 1 << 32)
    return np.bincount(rows, weights[indices], len(texts))


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
