"""Schema validation for every Parquet file in a table.

An explicit schema reads a missing column as nulls, schema inference samples a single file, and
schema merging hides which files lack a column. Tasks therefore read each file's footer, without
scanning rows, and pass the files that match. The remaining files, including any on a file system
that only Spark can open, are rechecked with Spark's own reader, which is authoritative.
"""

from __future__ import annotations

import itertools
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from pledgelake.session import run_concurrently
from pledgelake.sources import folders

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum invalid files listed per table in an error. `ExpectedSchema.report` lists them all.
MAX_NAMED = 20

UNREADABLE = "not readable as Parquet"

_REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "file": pa.string(),
        "n_rows": pa.int64(),
        "row_groups": pa.int32(),
        "faults": pa.list_(pa.string()),
    }
)


class SchemaError(ValueError):
    """Raised when files don't match the declared tables, columns or types."""


@dataclass(frozen=True)
class ExpectedSchema:
    """The `columns` and SQL types required in every file of `table` under `paths`.

    Column order is ignored and extra columns are allowed. A column may also come from a
    partition directory, such as `country=Norland`.
    """

    table: str
    paths: Sequence[str]
    columns: Mapping[str, str]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per file with `n_rows`, `row_groups` and `faults`, based on its footer."""
        paths_df = spark.read.format("binaryFile").load(list(self.paths)).select("path")

        def inspect_footers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [self._describe(file) for file in batch["path"].to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, _REPORT_SCHEMA)

        # Coalesce because Spark sizes partitions by file size, but only the footers are read.
        coalesced_df = paths_df.coalesce(spark.sparkContext.defaultParallelism)
        return coalesced_df.mapInArrow(
            inspect_footers, from_arrow_schema(_REPORT_SCHEMA)
        )

    def faults_of(self, file: str, dtypes: Mapping[str, str]) -> list[str]:
        return [
            f"column {self.table}.{column} is {dtypes.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in self.columns.items()
            if dtypes.get(column) != expected_type
            and (column in dtypes or not self._names(file, column))
        ]

    def is_met_by(self, file: str) -> bool:
        return not self._describe(file)["faults"]

    def _names(self, file: str, column: str) -> bool:
        relative_paths = (
            file[len(path) :] for path in self.paths if file.startswith(path)
        )
        return any(f"/{column}=" in relative_path for relative_path in relative_paths)

    def _describe(self, file: str) -> dict:
        file_info = {"table_name": self.table, "file": file}
        try:
            footer = _read_footer(file)
            dtypes = {
                field.name: _to_sql_type(field.type)
                for field in footer.schema.to_arrow_schema()
            }
        except (OSError, pa.ArrowException):
            return {**file_info, "faults": [UNREADABLE]}
        stats = {"n_rows": footer.num_rows, "row_groups": footer.num_row_groups}
        return {**file_info, **stats, "faults": self.faults_of(file, dtypes)}


def build_expected_schema(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> ExpectedSchema:
    """Build the expected schema for a file or directory, using its base name as the table name."""
    path = folders.qualify_path(spark, path)
    return ExpectedSchema(
        path.rpartition("/")[2].removesuffix(".parquet"), [path], columns
    )


def validate_tables(spark: SparkSession, *tables: ExpectedSchema) -> None:
    """Raise a SchemaError listing any missing tables, invalid files and mismatched columns."""
    results = run_concurrently(
        spark,
        lambda index: _find_schema_errors(spark, tables[index]),
        range(len(tables)),
    )
    if errors := list(itertools.chain.from_iterable(results.values())):
        raise SchemaError("\n".join(errors))


def confirm_schema_errors(
    spark: SparkSession, expected: ExpectedSchema, suspects: Iterable[str]
) -> list[str]:
    """Recheck `suspects` with Spark's reader and return errors for up to `MAX_NAMED` files."""

    def get_file_errors(file: str) -> list[str]:
        try:
            return expected.faults_of(
                file, dict(spark.read.parquet(folders.escape_glob(file)).dtypes)
            )
        except (Py4JJavaError, PySparkException) as error:
            cause = (
                error.java_exception.getMessage()
                if isinstance(error, Py4JJavaError)
                else error
            )
            return [f"{UNREADABLE} ({str(cause).splitlines()[0]})"]

    messages = []
    for batch in itertools.batched(suspects, MAX_NAMED):
        results = run_concurrently(spark, get_file_errors, sorted(batch))
        messages += [
            f"{file}: {'; '.join(errors)}" for file, errors in results.items() if errors
        ]
        if len(messages) > MAX_NAMED:
            return [*messages[:MAX_NAMED], f"and more files of {expected.table}"]
    return messages


def _find_schema_errors(spark: SparkSession, expected: ExpectedSchema) -> list[str]:
    if all(folders.is_file(spark, path) for path in expected.paths):
        suspects = itertools.filterfalse(expected.is_met_by, expected.paths)
    elif all(folders.find_last_match(spark, path) for path in expected.paths):
        flagged_df = expected.report(spark).where("size(faults) > 0").select("file")
        suspects = (row.file for row in flagged_df.repartition(1).toLocalIterator())
    else:
        return [f"{expected.paths[0]}: table {expected.table} is missing"]
    return confirm_schema_errors(spark, expected, suspects)


def _read_footer(file: str) -> pq.FileMetaData:
    """Read a Parquet footer. Hadoop paths are unescaped, so `file` can't be parsed as a URI."""
    base_uri, path = re.fullmatch(r"([^:]+:(?://[^/]*)?)(.*)", file, re.DOTALL).groups()
    file_system, root = pyarrow.fs.FileSystem.from_uri(f"{base_uri}/")
    return pq.read_metadata(root.rstrip("/") + path, filesystem=file_system)


def _to_sql_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        return "timestamp"
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except PySparkException:
        return str(arrow_type)
