"""An unvalidated export with the rows of all tables in one file, tagged by `table_name`.

`row_id` is a row's unique position in the export. Any other field can be null or invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pledgelake.functions.conditions import is_one_of
from pledgelake.schema import TABLES
from pledgelake.sources.journal import fields_for
from pledgelake.sources.snapshots import Draft

RAW_EXPORT_COLUMNS = {"row_id": "bigint", "table_name": "string", **fields_for(TABLES)}
UNKNOWN_TABLE = "unknown_table"


def export_path(folder: str, path: str | None = None) -> str:
    """Return `path` if given, otherwise the default export path in `folder`."""
    return str(path) if path else f"{str(folder).rstrip('/')}/raw_export.parquet"


def split_by_table(draft: Draft, raw_df: DataFrame) -> dict[str, DataFrame]:
    """Partition the export by table in one scan, routing unmatched rows to `UNKNOWN_TABLE`."""
    partition_expr = (
        f"if({is_one_of('table_name', TABLES)}, table_name, '{UNKNOWN_TABLE}')"
    )
    partitions = draft.write_parts(
        "raw_export", raw_df, partition_expr, [*TABLES, UNKNOWN_TABLE]
    )
    return {name: files.read(draft.spark) for name, files in partitions.items()}
