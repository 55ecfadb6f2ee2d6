"""Binary file I/O from tasks to shared storage, for formats that Spark has no writer for.

Files are written to a temporary path and renamed once complete. File names include a content hash,
so task retries are idempotent. Readers use an index committed by Spark, so they never see orphan
files from failed attempts.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def make_part_name(file_number: int, content: Iterable[bytes | memoryview]) -> str:
    """Build a file name, without extension, from the partition ID, file number and content hash."""
    digest = xxhash.xxh3_64()
    for chunk in content:
        digest.update(chunk)
    return f"part-{TaskContext.get().partitionId():06d}-{file_number:04d}-{digest.hexdigest()}"


def write_blob(uri: str, content: Iterable[bytes | memoryview]) -> None:
    file_system, path = _resolve_uri(uri)
    directory, file_name = posixpath.split(path)
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in content:
            stream.write(chunk)
    file_system.move(temp_path, path)


def open_blob(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def repartition_by_file(df: DataFrame, file_col: Column | str) -> DataFrame:
    """Repartition by file with a fixed count, so AQE won't coalesce small but expensive rows."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), file_col
    )


def get_distinct_files(index_df: DataFrame, column: str) -> DataFrame:
    """Return the distinct file names in `column`, distributed across partitions."""
    # Partition by hash: Spark would optimize away a repartition on the name itself, and then
    # coalesce the partitions produced by `distinct`.
    return repartition_by_file(index_df.select(column).distinct(), xxhash64(column))


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
