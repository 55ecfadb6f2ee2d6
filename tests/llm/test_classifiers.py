from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from pledgelake.llm import quality, queries, toxicity
from pledgelake.llm.corpus import sample_labelled_docs
from tests.llm.made_up import (
    LABELS,
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset, get_query_plan, read_rows


def held_out_recall_by_label(scores_df, folder, label_column):
    """Return the recall on held-out documents for labels 0 and 1."""
    true_labels = {
        row["doc_id"]: row[label_column] for row in read_rows(folder, "labels")
    }
    rows = scores_df.collect()
    assert (
        len(rows)
        == len({row.doc_id for row in rows})
        == len(read_rows(folder, "documents"))
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    return [
        np.mean(
            [
                row.predicted == label
                for row in held_out_rows
                if true_labels[row.doc_id] == label
            ]
        )
        for label in (0, 1)
    ]


def test_quality_recall_on_held_out_documents(spark, sample):
    folder = sample("sf0.01")
    assert (
        min(
            held_out_recall_by_label(
                queries.quality_scores(spark, folder), folder, "quality"
            )
        )
        > 0.95
    )


def test_toxicity_recall_on_held_out_documents(spark, sample):
    folder = sample("sf0.1")
    clean_recall, toxic_recall = held_out_recall_by_label(
        queries.toxicity_scores(spark, folder), folder, "toxic"
    )
    assert clean_recall > 0.995 and toxic_recall > 0.8


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_edge_cases_without_leaking_held_out_labels(
    spark, tmp_path_factory, query
):
    documents = [
        (n, generate_text(n) + " blorg!!" * (n % 2 * 20)) for n in range(60)
    ] + EDGE_CASE_DOCUMENTS
    labels = [(n, n % 2, n % 2) for n in range(60)]
    edge_case_labels = [(9001, None, None), (None, 1, 1), (404, 1, 1)]
    folder = write_corpus(
        tmp_path_factory.mktemp("true"), documents, labels + edge_case_labels
    )
    scores = query(spark, folder).collect()
    assert len(scores) == len(documents) and all(0 <= row.score <= 1 for row in scores)
    by_id = {row.doc_id: row for row in scores}
    assert (
        by_id[9001].score == pytest.approx(by_id[9002].score) and by_id[None].held_out
    )

    flipped = [(n, *[label ^ by_id[n].held_out] * 2) for n, label, _ in labels]
    folder = write_corpus(
        tmp_path_factory.mktemp("flipped"), documents, flipped + edge_case_labels
    )
    assert query(spark, folder).collect() == scores


@pytest.mark.parametrize("fit", [quality.fit_quality, toxicity.fit_toxicity])
def test_score_defaults_to_one_half_without_labels(spark, fit):
    model = fit(frame(spark, []), frame(spark, [], LABELS))
    score = model.score(spark, col("text"))
    assert to_multiset(frame(spark, EDGE_CASE_DOCUMENTS[:4]).select(score)) == {
        (0.5,): 4
    }
    assert frame(spark, []).select(score).collect() == []


def test_labelled_sample_is_bounded_and_has_unique_ids(spark):
    docs = frame(spark, [(n // 2, generate_text(n)) for n in range(40)])
    labels = frame(spark, [(n // 2, n % 2) for n in range(400)], LABELS)
    sampled = sample_labelled_docs(docs, labels, "quality", 7).collect()
    assert len({row.doc_id for row in sampled}) == len(sampled) == 7
    assert {row.label for row in sampled} == {1}


def test_knn_weights_by_cosine_similarity_and_includes_ties():
    labels = np.array([1, 0, 0, 1])
    cosines = np.array(
        [[0.9, 0.3, 0.1, 0.2], [0.5, 0.2, 0.2, 0.1], [0, -1, -1, -1]], np.float32
    )
    assert quality.predict_knn(cosines, labels, 2) == pytest.approx(
        [0.9 / 1.2, 0.5 / 0.9, 0.5]
    )


def test_blocked_matmul_matches_per_document_search(spark):
    rows = [
        (n, generate_text(n, 20 + n % 50).replace(" ", " | ", n % 3 * 9))
        for n in range(700)
    ]
    docs = frame(spark, rows).coalesce(1)
    labels = frame(
        spark, [(n, int(n % 3 == 0 or n % 7 == 0)) for n in range(200)], LABELS
    )
    model = quality.fit_quality(docs, labels, max_examples=150, dimensions=12)
    assert model.vectors.shape == (150, 12)

    scores = dict(docs.select("doc_id", model.score(spark, col("text"), 5)).collect())
    for doc_id, text in rows[::23]:
        vector = (
            quality.compute_term_weights(pa.array([text]))[0].astype(float)
            @ model.projection
        )
        cosines = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(cosines)[-5:]
        expected = np.average(model.labels[nearest], weights=cosines[nearest])
        assert scores[doc_id] == pytest.approx(expected, abs=1e-4)


def reference_terms(text: str) -> np.ndarray:
    """Compute reference term weights for a text of lowercase letters and punctuation."""

    def combine_hashes(*hashes: int) -> int:
        state = 0
        for offset, value in enumerate(hashes):
            state = (state + value + offset) * 0x9E3779B97F4A7C15 % (1 << 64)
            state ^= state >> 32
        return state * 0xBF58476D1CE4E5B9 % (1 << 64)

    words = text.split()
    counts = np.zeros(1024)
    last_seen = {}
    shapes = [
        xxhash.xxh3_64_intdigest(re.sub(r"\w+", "a", word).encode()) for word in words
    ]
    structure_terms = [
        *shapes,
        *map(combine_hashes, shapes, shapes[1:]),
        32 + len(words).bit_length(),
    ]
    for index, bigram in enumerate(zip(words, words[1:])):
        structure_terms += (
            [(index - last_seen[bigram]).bit_length()] if bigram in last_seen else []
        )
        last_seen[bigram] = index
    np.add.at(
        counts, [xxhash.xxh3_64_intdigest(word.encode()) % 256 for word in words], 1
    )
    np.add.at(counts, [256 + term % 768 for term in structure_terms], 1)
    return np.sqrt(counts)


def test_quality_query_matches_reference_knn(spark, tmp_path):
    texts = [
        generate_text(n, 30 + n).replace(" ", " | ", n % 4 * 6) + " a b" * (n % 5)
        for n in range(75)
    ]
    labels = np.array([n % 4 == 0 or n % 7 == 0 for n in range(75)], int)
    folder = write_corpus(tmp_path, enumerate(texts), enumerate(labels.tolist()))
    rows = sorted(queries.quality_scores(spark, folder).collect())
    train_mask = np.array([not row.held_out for row in rows])

    terms = np.array([reference_terms(text) for text in texts])
    terms *= np.log((train_mask.sum() + 2) / ((terms[train_mask] > 0).sum(axis=0) + 1))
    latent = terms @ np.linalg.svd(terms[train_mask], full_matrices=False).Vh.T
    latent /= np.linalg.norm(latent, axis=1)[:, None]
    for row, cosines in zip(rows, latent @ latent[train_mask].T, strict=True):
        nearest = np.argsort(cosines)[-15:]
        expected = np.average(labels[train_mask][nearest], weights=cosines[nearest])
        assert row.score == pytest.approx(expected, abs=1e-4)


def reference_features(text: str | None) -> dict[tuple, float]:
    """Return unhashed features: the bias, unigrams, and skip-grams up to three words apart."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    skip_grams = (
        (left, gap, right)
        for gap in (1, 2, 3)
        for left, right in zip(words, words[gap:])
    )
    return {(): 1, **{(word,): 1 for word in words}, **dict.fromkeys(skip_grams, 0.25)}


def reference_ftrl(shards: list[list[tuple[str, int]]], config: toxicity.FtrlConfig):
    """Apply the published FTRL update per example and feature; return the scoring function."""
    examples = [example for shard in shards for example in shard]
    total_counts = Counter(i for text, _ in examples for i in reference_features(text))
    toxic_counts = Counter(
        i for text, label in examples for i in reference_features(text) if label
    )
    z, n = defaultdict(float), defaultdict(float)

    def select_features(text):
        frequent = (
            (i, x) for i, x in reference_features(text).items() if toxic_counts[i] >= 2
        )
        return {
            i: x for i, x in frequent if toxic_counts[i] * x * config.epochs > config.l1
        }

    def compute_weight(z_i, n_i):
        if abs(z_i) <= config.l1:
            return 0.0
        denominator = (config.beta + math.sqrt(n_i)) / config.alpha + config.l2
        return -(z_i - math.copysign(config.l1, z_i)) / denominator

    def score(text, z=z, n=n):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(z[i], n[i]) * x
                    for i, x in select_features(text).items()
                )
            )
        )

    for epoch in range(config.epochs):
        epoch_start_state = z.copy(), n.copy()
        for shard in shards:
            shard_counts = Counter(
                i for text, _ in shard for i in reference_features(text)
            )
            shard_z, shard_n = (state.copy() for state in epoch_start_state)
            for index in np.random.default_rng(epoch).permutation(len(shard)):
                text, label = shard[index]
                error = score(text, shard_z, shard_n) - label
                for i, x in select_features(text).items():
                    scale = total_counts[i] / shard_counts[i]
                    delta_n = scale * (error * x) ** 2
                    sigma = (
                        math.sqrt(shard_n[i] + delta_n) - math.sqrt(shard_n[i])
                    ) / config.alpha
                    delta_z = scale * error * x - sigma * compute_weight(
                        shard_z[i], shard_n[i]
                    )
                    shard_z[i], shard_n[i] = shard_z[i] + delta_z, shard_n[i] + delta_n
                    z[i], n[i] = z[i] + delta_z / scale, n[i] + delta_n / scale
    return score


def test_toxicity_query_matches_reference_ftrl(spark, tmp_path):
    # "blorg" is an insult made up for this test.
    texts = {
        n: generate_text(n % 70, 8) + ", BLORG!" * (n % 3 == 0) for n in range(240)
    }
    folder = write_corpus(
        tmp_path, texts.items(), [(n, 1, int(n % 3 == 0)) for n in texts]
    )
    scores_df = queries.toxicity_scores(spark, folder).selectExpr(
        "*", "hash(doc_id) & 7 AS shard"
    )
    rows = sorted(scores_df.collect())
    shards = defaultdict(list)
    for row in rows:
        if not row.held_out:
            shards[row.shard].append((texts[row.doc_id], row.doc_id % 3 == 0))
    score = reference_ftrl(list(shards.values()), toxicity.FtrlConfig())
    assert [row.score for row in rows] == pytest.approx(
        list(map(score, texts.values()))
    )


def test_single_shard_matches_reference_ftrl(spark):
    examples = [
        (generate_text(n, 8) + " blorg" * (n % 3 == 0), int(n % 3 == 0))
        for n in range(30)
    ]
    config = toxicity.FtrlConfig(0.5, 1, l1=0.3, l2=0.1, epochs=2)
    docs = frame(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = frame(
        spark, [(n, 1, label) for n, (_, label) in enumerate(examples)], LABELS
    )
    model = toxicity.fit_toxicity(docs, labels, learner=config, shards=1)
    score = reference_ftrl([examples], config)
    for text, actual in docs.select("text", model.score(spark, col("text"))).collect():
        assert actual == pytest.approx(score(text))


@pytest.mark.parametrize("shards", [1, 4, 10])
def test_learns_rare_words_regardless_of_shard_count(spark, shards):
    # Each of 200 made-up slurs appears in only 8 of 40,000 texts.
    rng = random.Random(9)

    def make_text(n):
        filler = " ".join(f"w{rng.randrange(5000)}" for _ in range(12))
        return f"{filler} slur{n // 8}" if n < 1600 else filler

    model = toxicity.fit_toxicity(
        frame(spark, [(n, make_text(n)) for n in range(40_000)]).select(
            "doc_id", "text"
        ),
        frame(spark, [(n, 1, int(n < 1600)) for n in range(40_000)], LABELS),
        shards=shards,
    )
    filtered_df = toxicity.drop_toxic(
        frame(spark, [(n, make_text(n)) for n in range(0, 8000, 8)]), model
    )
    false_negatives, true_negatives = filtered_df.selectExpr(
        "count_if(doc_id < 1600)", "count_if(doc_id >= 1600)"
    ).first()
    assert false_negatives <= 10 and true_negatives == 800


def test_sparse_model_detects_words_and_skip_grams_at_any_position(spark):
    # "blorg" and "you ... snark" are insults made up for this test; either word alone is harmless.
    templates = ["Blorg!", "you {} snark", "snark {} you", "{} you", "snark {}", "{}"]

    def make_text(n):
        return f"{generate_text(n, 20)} {templates[n % 6].format(f'word{n}')} {generate_text(-n, 5)}"

    model = toxicity.fit_toxicity(
        frame(spark, [(n, make_text(n)) for n in range(1800)]),
        frame(spark, [(n, 1, int(n % 6 < 2)) for n in range(1800)], LABELS),
        shards=2,
    )
    assert len(model.features) < 300

    clean_rows = [
        (n, make_text(n), None) for n in range(2000, 2060) if n % 6 >= 2
    ] + EDGE_CASE_DOCUMENTS[:5]
    toxic_rows = [(n, make_text(n)) for n in range(2000, 2060) if n % 6 < 2]
    docs = frame(
        spark, [*clean_rows, *toxic_rows, (1, "filler " * 400_000 + "(BLORG)")]
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_query_plan(
        filtered_df
    )
    assert set(to_multiset(filtered_df.select("doc_id", "text", "source"))) == set(
        clean_rows
    )
