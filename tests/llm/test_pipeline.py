from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    frame,
    generate_text,
    write_corpus,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, plain_ids):
    # "blorg" is a synthetic toxic term used for this test.
    rows = [
        (n, generate_text(n, 120) + " blorg" * (n % 4 == 0), f"s{n % 3}")
        for n in range(400)
    ]
    rows += [
        (500, generate_text(1, 120), "s0"),
        (501, replace_random_words(generate_text(2, 120), 1), "s0"),
        *EDGE_CASE_DOCUMENTS,
    ]
    corpus_dir = write_corpus(
        tmp_path, rows, [(n, 1, int(n % 4 == 0)) for n in range(300)]
    )

    docs_df, results = frame(spark, rows), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == Counter(
        range(0, 400, 4)
    )
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter(
        [1, 9001, 9007, None]
    )
    assert id_counts["exact_dedup"] - id_counts["jaccard_join"] == Counter([501])
    assert set(id_counts["mixing"]) < set(id_counts["jaccard_join"])
    assert all(
        id_counts["mixing"][doc_id] <= 2 * count
        for doc_id, count in id_counts["jaccard_join"].items()
    )
    assert id_counts["mixing"].total() > id_counts["jaccard_join"].total()
    assert sum(row.length for row in results["packing"]) == sum(
        len(plain_ids(row.text)) + 1 for row in results["mixing"]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
