"""Truncate lineage by writing intermediate results to shared storage.

A written table survives executor loss, keeps the plans of iterative jobs short and, unlike
`DataFrame.checkpoint`, gives Spark accurate size statistics, so that a result that has become
small is broadcast instead of shuffling the large side again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pledgelake.session import new_scratch_folder
from pledgelake.sources.files import Files, write_files, write_parts, write_split

_FOLDER = "intermediate/step"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so later uses don't recompute them."""
    return materialize_files(rows).read(rows.sparkSession)


def materialize_files(rows: DataFrame) -> Files:
    """Materialize `rows` and return the files, for callers that combine results into one table."""
    return write_files(rows, new_scratch_folder(rows.sparkSession, _FOLDER))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the SQL aggregates in `metrics` in the same pass."""
    observation = Observation()
    columns = (F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    return materialize(rows.observe(observation, *columns)), observation.get


def materialize_split(rows: DataFrame, condition: str) -> tuple[Files, Files]:
    """Materialize `rows`, split into those that match a SQL condition and those that don't."""
    return write_split(rows, condition, new_scratch_folder(rows.sparkSession, _FOLDER))


def materialize_partitions(
    rows: DataFrame, partition_expr: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Materialize `rows` partitioned by the SQL `partition_expr`, which yields one of `names`."""
    partitions = write_parts(
        rows, partition_expr, names, new_scratch_folder(rows.sparkSession, _FOLDER)
    )
    return {name: files.read(rows.sparkSession) for name, files in partitions.items()}


@contextmanager
def persisted(rows: DataFrame) -> Iterator[None]:
    """Cache `rows` within the context. Unlike `materialize`, this preserves their partitioning.

    The cache is populated eagerly, because only then does Spark know that partitioning.
    """
    try:
        rows.persist().count()
        yield
    finally:
        rows.unpersist()
