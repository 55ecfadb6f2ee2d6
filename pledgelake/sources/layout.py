"""Clustering keys for each stored table, chosen so that filters can skip most files.

Parquet records min/max statistics for each column in every row group. These only enable data
skipping if rows that are read together are colocated. Range partitioning samples the data to
produce evenly sized files despite skew, which partitioning by month or project would not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.schema import TABLES
from pledgelake.sources.pledge_totals import PLEDGE_TOTALS

LEDGER = "ledger"

# Every sort order ends in a unique key, so a skewed project or month can span several partitions.
CLUSTERING = {name: table.key for name, table in TABLES.items()} | {
    # Rankings filter on one project type, and recent successes on one month of deadlines.
    "projects": ("ptype", "deadline", "id"),
    "updates": ("id", "posted"),
    "rewards": ("id", "name"),
    # Refund jobs read the few pledges with a request; other jobs filter by date or project.
    "backs": ("request IS NULL", "trunc(backing, 'month')", "id", "email"),
    "refunds": ("trunc(decided, 'month')", "pid", "email"),
    PLEDGE_TOTALS: ("id",),
    LEDGER: ("journal", "seq"),
}


def cluster_table(name: str, df: DataFrame) -> DataFrame:
    """Range-partition and sort a table by its clustering keys. A no-op if it has none."""
    sort_cols = [F.expr(expr) for expr in CLUSTERING.get(name, ())]
    return (
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        if sort_cols
        else df
    )
