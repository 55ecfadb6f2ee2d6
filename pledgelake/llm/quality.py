"""A k-nearest-neighbours document quality classifier based on latent semantic analysis.

Each text is represented as a tf-idf vector of hashed features. Besides words, these include
structural features, which distinguish low-quality text from prose in any language. The latent
space is a truncated SVD of the labelled vectors (Deerwester et al., 1990).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from pledgelake.llm import words
from pledgelake.llm.corpus import sample_labelled_docs

# Hash words and structural features into separate bucket ranges so word counts can't dominate.
_WORD_BUCKETS = 256
_FORM_BUCKETS = 768
NUM_FEATURES = _WORD_BUCKETS + _FORM_BUCKETS

# A word shape keeps punctuation and collapses each run of letters or digits to one character.
_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)

# Documents per block of the similarity matrix, which uses 4 bytes per (document, example) pair.
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """The projection from features to the latent space, and the labelled unit vectors in it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(
        self, spark: SparkSession, text: Column, num_neighbours: int = 15
    ) -> Column:
        """Score each full text as the cosine-weighted positive rate of its nearest neighbours.

        The search is exhaustive and includes all ties for the last neighbour. Null text is treated
        as empty. A text with no similar examples gets the overall positive rate, or 0.5 if there
        are no labels. Text length is limited only by what fits in a task.
        """
        broadcast_model = spark.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels)
        )

        @arrow_udf("double")
        def score_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            projection, vectors, labels = broadcast_model.value
            for texts in words.iter_text_slices(batches):
                latent = _normalize_rows(compute_term_weights(texts) @ projection)
                for start in range(0, len(latent), _BLOCK_ROWS):
                    block = latent[start : start + _BLOCK_ROWS]
                    yield pa.array(
                        predict_knn(block @ vectors.T, labels, num_neighbours)
                    )

        return score_quality(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    dimensions: int = 64,
) -> QualityModel:
    """Train on `labels.quality` using a hash sample of at most `max_examples` labelled documents.

    Executors convert the texts to fixed-size feature vectors (4 KiB each), and only those are
    collected. The model uses `4 * dimensions` bytes per example and per feature: 2.4 MB by default.
    """

    @arrow_udf("array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in words.iter_text_slices(batches):
            yield words.to_list_array(list(compute_term_weights(texts)), np.float32)

    sample = sample_labelled_docs(docs, labels, "quality", max_examples)
    examples = sample.select(
        "doc_id", "label", extract_features("text").alias("terms")
    ).toArrow()
    order = np.argsort(examples["doc_id"].to_numpy())
    features = pc.list_flatten(examples["terms"]).to_numpy().reshape(-1, NUM_FEATURES)
    return fit_latent_space(
        features[order], examples["label"].to_numpy()[order], dimensions
    )


def fit_latent_space(
    features: np.ndarray, labels: np.ndarray, dimensions: int
) -> QualityModel:
    """Fit a model by projecting the examples' tf-idf vectors onto the top singular vectors."""
    idf = np.log((len(features) + 2) / (np.count_nonzero(features, axis=0) + 1)).astype(
        np.float32
    )
    tfidf = _normalize_rows(features * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    basis = eigenvectors[:, eigenvalues > 1e-5 * eigenvalues[-1]]
    projection = idf[:, None] * basis[:, -dimensions:]
    return QualityModel(projection, _normalize_rows(features @ projection), labels)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the hashed feature counts, with one row per text.

    The structural features are word shapes, shape bigrams, the distance from each repeated word
    bigram to its previous occurrence, and text length. Distances and lengths use log2 buckets.
    """
    tokens = words.encode_words(pc.ascii_split_whitespace(texts))
    shapes = tokens.vocabulary
    for pattern, replacement in _SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = words.hash_strings(pc.utf8_lower(tokens.vocabulary))[tokens.codes]
    shape_hashes = words.hash_strings(shapes)[tokens.codes]
    lengths = np.bincount(tokens.rows, minlength=len(texts))

    def count_by_bucket(
        hashes: np.ndarray, rows: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        flat_idx = rows * num_buckets + (hashes % num_buckets).astype(np.int64)
        return np.bincount(flat_idx, minlength=len(texts) * num_buckets).reshape(
            -1, num_buckets
        )

    structural_features = (
        (shape_hashes, tokens.rows),
        words.hash_ngrams(shape_hashes, tokens.rows, (0, 1)),
        _find_repeated_ngrams(*words.hash_ngrams(word_hashes, tokens.rows, (0, 1))),
        (32 + _bit_length(lengths), np.arange(len(texts))),
    )
    counts = [
        count_by_bucket(word_hashes, tokens.rows, _WORD_BUCKETS),
        sum(
            count_by_bucket(hashes, rows, _FORM_BUCKETS)
            for hashes, rows in structural_features
        ),
    ]
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def predict_knn(
    cosines: np.ndarray, labels: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each row's `num_neighbours` nearest neighbours."""
    if not len(labels):
        return np.full(len(cosines), 0.5)
    cutoff_idx = max(len(labels) - num_neighbours, 0)
    min_cosines = np.partition(cosines, cutoff_idx, axis=1)[:, cutoff_idx, None]
    flat_idx = np.flatnonzero(cosines >= np.maximum(min_cosines, np.float32(1e-6)))
    rows, neighbour_idx = np.divmod(flat_idx, len(labels))
    weights = cosines[rows, neighbour_idx].astype(np.float64)
    total_weight = np.bincount(rows, weights, len(cosines))
    positive_weight = np.bincount(rows, weights * labels[neighbour_idx], len(cosines))
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(cosines), labels.mean()),
        where=total_weight > 0,
    )


def _find_repeated_ngrams(
    ngrams: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ngrams, kind="stable")
    previous, current = order[:-1], order[1:]
    is_repeat = (ngrams[previous] == ngrams[current]) & (
        rows[previous] == rows[current]
    )
    return _bit_length((current - previous)[is_repeat]), rows[current[is_repeat]]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-12)
    )
