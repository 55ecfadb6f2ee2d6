"""Helpers for writing small Parquet test datasets and comparing results."""

from __future__ import annotations

import contextlib
import io
import itertools
import json
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

import pledgelake
from pledgelake.jobs import JOBS
from pledgelake.schema import MONEY, TABLES
from pledgelake.sources.journal import JOURNAL_COLUMNS, ROW_INSERT_COLUMNS
from pledgelake.sources.raw_export import RAW_EXPORT_COLUMNS

COLUMNS = {name: table.columns for name, table in TABLES.items()} | {
    "submissions": JOURNAL_COLUMNS,
    "row_inserts": ROW_INSERT_COLUMNS,
    "raw_export": RAW_EXPORT_COLUMNS,
}
REFERENCE_SQL_FILES = {
    file.stem: file
    for file in Path(pledgelake.__file__).parent.glob("*/sql/*.sql")
    if file.stem in JOBS
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
    f"array<{MONEY}>": pa.list_(pa.decimal128(18, 2)),
}

CENT = Decimal("0.01")


def write_rows(path: Path, table: str, rows) -> str:
    """Write rows (dicts, or tuples in column order) to a single Parquet file."""
    columns = COLUMNS[table]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_site(data_dir: Path, **tables) -> str:
    assert set(tables) <= set(COLUMNS)
    for name in COLUMNS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_journal(*writes: dict) -> list[dict]:
    """Build journal entries, assigning sequence numbers in argument order."""
    return [
        {"seq": seq, "sent": datetime(2025, 5, 1), **write}
        for seq, write in enumerate(writes, 1)
    ]


def pledges(edges) -> list[tuple]:
    """Return a pledge with amount 1 for each distinct (backer number, project id) pair."""
    backing_date = date(2025, 1, 1)
    return [
        (f"backer{n}", "print", pid, backing_date, None, 1)
        for n, pid in dict.fromkeys(edges)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in COLUMNS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(job: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB to get its expected result."""
    return run_sql(data_dir, REFERENCE_SQL_FILES[job].read_text(encoding="utf-8"))


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or list of dicts to an unordered multiset of rows."""
    rows = rows.toArrow() if hasattr(rows, "toArrow") else rows
    rows = rows.to_pylist() if isinstance(rows, pa.Table) else rows
    return Counter(tuple(row.values()) for row in rows)


def assert_same(actual_df, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def collect_reasons(outcomes_df) -> list[str]:
    return [
        row.reason for row in sorted(outcomes_df.collect(), key=lambda row: row.seq)
    ]


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def measure_row_metrics(spark, action) -> Counter:
    """Run `action()` and return its `read`, `shuffled` and `written` row counts from the event log.

    `fullest` is the maximum number of shuffle records read by a single task.
    """
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in next(Path(log_dir).glob("*/events_*")).read_bytes().splitlines():
            if task := json.loads(line).get("Task Metrics"):
                metrics["read"] += task["Input Metrics"]["Records Read"]
                metrics["shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["written"] += task["Output Metrics"]["Records Written"]
                shuffle_records_read = task["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics["fullest"] = max(metrics["fullest"], shuffle_records_read)
    assert metrics["read"]
    return metrics


class Stop(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(
    target_class: type, method_name: str, call: int = 1, after_call: bool = False
):
    """Return a patch that raises Stop before or after the given call to a method (1-based)."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after_call:
            original(*args, **kwargs)
        raise Stop

    return mock.patch.object(target_class, method_name, wrapper)
