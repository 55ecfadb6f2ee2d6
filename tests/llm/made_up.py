"""Synthetic texts and edge-case rows that every operator must handle."""

from __future__ import annotations

import math
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import pledgelake.llm

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

_SYLLABLES = "ba ko mi ru te sha lo ven dé ßu na pi".split()

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = """row_key ROW_KEY_ row size group copies label score digest block shard slot range run
    position length start ids content payload page _spread count key
    vector x task rank tiles record keyed lot number kept""".split()


def generate_text(seed: object, num_words: int = 60) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int = 1) -> str:
    """Return the text with randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "web"),
    (9004, "one", ""),
    (9005, "Ünï cödé 😀 \x00 <|endoftext|> 字 ", "books"),
    (9006, generate_text("long", 30_000), "books"),
    (9007, generate_text("twice"), "web"),
    (9007, generate_text("twice"), "web"),
    (9008, generate_text("first of its id"), None),
    (9008, generate_text("second of its id"), None),
    (None, generate_text("nameless"), "web"),
    (None, None, None),
    (-(2**63), generate_text("lowest"), "web"),
    (2**63 - 1, generate_text("highest"), "web"),
]

INVALID_VECTORS = [
    (9000, None),
    (9050, [1.0, None]),
    (9100, [math.nan, 1.0]),
    (9150, [1.0, -math.inf]),
]


def table(rows, schema: pa.Schema = DOCUMENTS) -> pa.Table:
    """Build an Arrow table from tuples in column order; omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, rows, schema: pa.Schema = DOCUMENTS):
    """Build a DataFrame from the rows, with extra columns to expose column name collisions."""
    extra_columns = {name: lit("caller's own") for name in _CONFLICTING_COLUMNS}
    return spark.createDataFrame(table(rows, schema)).withColumns(extra_columns)


def write_corpus(folder: Path, documents=(), labels=(), pages=(), embeddings=()) -> str:
    pq.write_table(table(embeddings, EMBEDDINGS), folder / "embeddings.parquet")
    pq.write_table(table(documents), folder / "documents.parquet")
    pq.write_table(table(labels, LABELS), folder / "labels.parquet")
    pq.write_table(table(pages, PAGES), folder / "pages.parquet")
    return str(folder)


def run_reference_sql(query_name: str, folder: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the expected result."""
    sql_path = Path(pledgelake.llm.__file__).parent / "sql" / f"{query_name}.sql"
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return conn.sql(sql_path.read_text(encoding="utf-8")).to_arrow_table()
