"""Immutable Parquet folders with a known schema."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pledgelake.operators.screens import adaptive_anti_join
from pledgelake.schema import to_ddl
from pledgelake.sources import folders, footers

log = logging.getLogger(__name__)

# A row's physical position: a hash of its file name, and its row index in that file.
_ROW_POSITION_COLUMNS = {
    "_file": "xxhash64(_metadata.file_name)",
    "_row": "_metadata.row_index",
}


@dataclass(frozen=True)
class Files:
    """The Parquet files or folders that make up one table.

    Attributes:
        removed: folders of position deletes for rows in `paths`. Each delete record is a copy of
            the deleted row, together with its position.
    """

    schema: str
    paths: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()

    @classmethod
    def like(cls, df: DataFrame, *paths: str) -> Files:
        return cls(to_ddl(dict(df.dtypes)), paths)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            self.located(spark).drop(*_ROW_POSITION_COLUMNS)
            if self.removed
            else self._scan(spark, self.paths)
        )

    def located(self, spark: SparkSession) -> DataFrame:
        """Return live rows with their positions, so they can be written as position deletes."""
        position_exprs = (
            f"{expr} AS {name}" for name, expr in _ROW_POSITION_COLUMNS.items()
        )
        df = self._scan(spark, self.paths).selectExpr("*", *position_exprs)
        deletes_df = Files(
            to_ddl(dict.fromkeys(_ROW_POSITION_COLUMNS, "bigint")), self.removed
        ).read(spark)
        return adaptive_anti_join(df, deletes_df)

    def removed_share(self, spark: SparkSession) -> float:
        """Return the fraction of rows in `paths` marked as deleted. Reads only Parquet footers."""
        return (
            self._scan(spark, self.removed).count()
            / self._scan(spark, self.paths).count()
        )

    def since(self, spark: SparkSession, previous: Files) -> DataFrame:
        """Return the changes since `previous`, with a `sign` of 1 for inserts and -1 for deletes.

        Only folders that differ between the versions are read. Rows that merely moved cancel out.
        """

        def read_added_rows(target: Files, base: Files) -> DataFrame:
            added_paths = {*target.paths} - {*base.paths}
            restored_paths = {*base.removed} - {*target.removed}
            return self._scan(spark, sorted(added_paths | restored_paths))

        inserted_df = read_added_rows(self, previous)
        deleted_df = read_added_rows(previous, self)
        return inserted_df.selectExpr("*", "1 AS sign").union(
            deleted_df.selectExpr("*", "-1 AS sign")
        )

    def __add__(self, other: Files) -> Files:
        return Files(
            self.schema, self.paths + other.paths, self.removed + other.removed
        )

    def _scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        if not paths:
            # limit(0) lets Spark detect the empty relation and optimise away its joins and unions.
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*paths)


def read_validated(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the declared columns, or raise a SchemaError listing the files with missing columns."""
    footers.validate_tables(spark, footers.build_expected_schema(spark, path, columns))
    return Files(to_ddl(columns), (path,)).read(spark)


def write_files(df: DataFrame, folder: str) -> Files:
    """Write `df` under `folder`, reusing the output of an earlier successful attempt if any."""
    return Files.like(df, _write_once(df, folder))


def write_split(df: DataFrame, condition: str, folder: str) -> tuple[Files, Files]:
    """Like `write_files`, but split rows matching a SQL condition from the rest in one pass."""
    partitions = write_parts(df, f"if({condition}, 'yes', 'no')", ("yes", "no"), folder)
    return partitions["yes"], partitions["no"]


def write_parts(
    df: DataFrame, partition_expr: str, partition_names: Sequence[str], folder: str
) -> dict[str, Files]:
    """Write `df` partitioned by a SQL expression that evaluates to one of `partition_names`.

    Empty partitions have no paths.
    """
    output_path = _write_once(
        df.selectExpr("*", f"{partition_expr} AS part"), folder, "part"
    )

    def get_partition_files(name: str) -> Files:
        path = f"{output_path}/part={name}"
        return Files.like(
            df, *([path] if folders.exists(df.sparkSession, path) else [])
        )

    return {name: get_partition_files(name) for name in partition_names}


def _write_once(df: DataFrame, folder: str, partition_by: str | None = None) -> str:
    for attempt in itertools.count():
        path = f"{folder}/attempt-{attempt}"
        if not folders.exists(df.sparkSession, path):
            df.write.parquet(path, partitionBy=partition_by)
            return path
        if folders.exists(df.sparkSession, f"{path}/_SUCCESS"):
            log.info("reusing %s from an earlier attempt", path)
            return path
