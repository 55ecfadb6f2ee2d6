"""Test that every file is validated against its table schema and that errors name the file.

All names and card tokens are synthetic.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pledgelake import SnapshotStore, open_tables
from pledgelake.jobs import JOBS
from pledgelake.plans.exports import inspect_files, load_tables
from pledgelake.schema import TABLES
from pledgelake.sources import footers
from pledgelake.sources.footers import SchemaError
from pledgelake.streaming.feeds import Feed
from tests.support import COLUMNS, write_rows

PLEDGE = ("fan", "print", 1, date(2025, 1, 1), None, 5)


def write_multi_file_table(
    export_dir: Path, table: str, files: int = 3, rows=()
) -> Path:
    """Write an export with `table` as a directory of part files and return that directory."""
    for name in set(COLUMNS) - {table}:
        write_rows(export_dir / f"{name}.parquet", name, [])
    for file_index in range(files):
        write_rows(
            export_dir / f"{table}.parquet/part-{file_index}.parquet", table, rows
        )
    return export_dir / f"{table}.parquet"


def corrupt_column(path: Path, column: str, dtype: pa.DataType | None = None) -> None:
    """Drop a column from a Parquet file, or replace it with nulls of `dtype` if given."""
    table = pq.read_table(path, partitioning=None).drop_columns([column])
    pq.write_table(
        table.append_column(column, pa.nulls(len(table), dtype)) if dtype else table,
        path,
    )


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("edit_users", "submissions", "cc2"),
        ("edit_users", "users", "cc2"),
        ("save_tables", "backs", "request"),
        ("diff_export", "raw_export", "zip"),
        ("restore_export", "raw_export", "cc2"),
        ("insert_rows", "row_inserts", "min_amt"),
        ("enforce_length_limits", "submissions", "names"),
        ("stream_pledge_intake", "submissions", "amount"),
    ],
)
def test_missing_column_in_later_file_aborts_write(spark, tmp_path, job, table, column):
    corrupt_column(
        write_multi_file_table(tmp_path / "in", table) / "part-1.parquet", column
    )
    with pytest.raises(
        SchemaError, match=f"part-1.parquet: column {table}.{column} is missing"
    ):
        JOBS[job](spark, str(tmp_path / "in"), out=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_report_validates_only_tables_it_reads(spark, tmp_path):
    corrupt_column(
        write_multi_file_table(tmp_path, "backs") / "part-2.parquet",
        "amount",
        pa.float64(),
    )
    with pytest.raises(
        SchemaError, match=r"part-2.parquet: column backs.amount is double"
    ):
        JOBS["project_funding"](spark, str(tmp_path))
    assert JOBS["users_without_role"](spark, str(tmp_path)).isEmpty()


def test_reports_type_mismatches_and_unreadable_files(spark, tmp_path):
    export_dir = tmp_path / "50% of the #export"
    table_dir = write_multi_file_table(export_dir, "updates", files=5)
    corrupt_column(table_dir / "part-1.parquet", "id", pa.int32())
    corrupt_column(table_dir / "part-2.parquet", "posted", pa.timestamp("us", "UTC"))
    # Truncate one file to corrupt its Parquet footer.
    (table_dir / "part-3.parquet").write_bytes(
        (table_dir / "part-3.parquet").read_bytes()[:-9]
    )
    with pytest.raises(SchemaError) as exc_info:
        load_tables(spark, str(export_dir))
    errors = [
        line.partition("updates.parquet/")[2]
        for line in str(exc_info.value).splitlines()
    ]
    assert [line.partition(" (")[0] for line in errors] == [
        "part-1.parquet: column updates.id is int, expected bigint",
        "part-2.parquet: column updates.posted is timestamp, expected timestamp_ntz",
        "part-3.parquet: not readable as Parquet",
    ]
    file_reports = inspect_files(spark, str(export_dir)).collect()
    assert len(file_reports) == len(TABLES) + 4
    assert sorted(Path(row.file).stem for row in file_reports if row.faults) == [
        f"part-{file_index}" for file_index in (1, 2, 3)
    ]


def test_schema_error_limits_number_of_listed_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(footers, "MAX_NAMED", 2)
    for path in write_multi_file_table(tmp_path, "users", files=9).iterdir():
        corrupt_column(path, "name")
    with pytest.raises(
        SchemaError, match=r"\A(.*users.name is missing.*\n){2}and more files"
    ):
        open_tables(spark, str(tmp_path)).users.count()


def test_accepts_reordered_extra_and_partition_columns(spark, tmp_path):
    table_dir = write_multi_file_table(tmp_path, "backs", files=0)
    for pid in (7, 8):
        path = Path(write_rows(table_dir / f"id={pid}/part.parquet", "backs", [PLEDGE]))
        table = pq.read_table(path, partitioning=None).drop_columns(["id"])
        pq.write_table(
            table.select(table.column_names[::-1]).append_column("note", [["x"]]), path
        )
    (table_dir / "_SUCCESS").touch()
    assert sorted(
        row.id for row in open_tables(spark, str(tmp_path)).backs.collect()
    ) == [7, 8]


def test_validates_files_on_hadoop_only_filesystems(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.exports.link./site", tmp_path.as_uri())
    table_dir = write_multi_file_table(tmp_path, "backs", rows=[PLEDGE])
    assert open_tables(spark, "viewfs://exports/site").backs.count() == 3
    corrupt_column(table_dir / "part-2.parquet", "request")
    with pytest.raises(
        SchemaError, match="viewfs://exports/site/backs.parquet/part-2.*request"
    ):
        open_tables(spark, "viewfs://exports/site").backs.count()


def test_validates_file_arriving_during_stream_startup(spark, tmp_path):
    table_dir = write_multi_file_table(tmp_path, "backs", rows=[PLEDGE])
    out = str(tmp_path / "out")
    feed = Feed(spark, TABLES["backs"].columns, str(table_dir))
    corrupt_column(
        Path(write_rows(table_dir / "late.parquet", "backs", [PLEDGE])), "amount"
    )
    with pytest.raises(
        StreamingQueryException, match="late.parquet: column backs.amount"
    ):
        feed.consume(
            feed.rows, "copy", out, lambda draft, df: draft.append("copies", df)
        )
    assert not SnapshotStore(spark, out).current().version
