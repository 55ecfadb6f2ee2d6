"""Lookup joins that enrich each write with the columns needed by the validation rules.

Stored tables are Bloom-filtered on the batch's keys first, so shuffle size scales with the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pledgelake.operators.funding import with_totals
from pledgelake.operators.joins import lookup, semi_join, union_all
from pledgelake.operators.screens import KeyBloomFilter, bloom_prefilter
from pledgelake.schema import ForeignKey
from pledgelake.sources.tables import Tables

_PARENT_COLUMNS = {
    "rewards": ["min_amt AS reward_min_amt"],
    "backs": ["request AS pledge_request"],
}


def with_parents(
    tables: Tables, batch: DataFrame, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Add a `has_<parent>` flag for each foreign key, plus the parent columns the rules need."""
    enriched = batch
    for fk in foreign_keys:
        parent = tables[fk.parent].selectExpr(
            *fk.parent_key,
            f"true AS has_{fk.parent}",
            *_PARENT_COLUMNS.get(fk.parent, ()),
        )
        join_keys = batch.select(*fk.columns)
        parent = bloom_prefilter(parent, join_keys)
        if fk.parent == "backs":
            parent = semi_join(parent, join_keys)
        enriched = lookup(enriched, parent, fk.columns, "left")
    return enriched


def mask_later_parents(
    df: DataFrame, foreign_keys: Iterable[ForeignKey], added: Mapping[str, DataFrame]
) -> DataFrame:
    """Set `has_<parent>` to null where the parent row is in `added` with a higher `seq`."""
    for fk in foreign_keys:
        if fk.parent in added:
            new_parents = added[fk.parent].selectExpr(*fk.parent_key, "seq AS _since")
            df = lookup(df, new_parents, fk.columns, "left")
            flag_col = f"has_{fk.parent}"
            df = df.withColumn(
                flag_col, expr(f"if(_since > seq, NULL, {flag_col})")
            ).drop("_since")
    return df


def with_project_dates(
    tables: Tables,
    df: DataFrame,
    project_col: str = "id",
    batch: DataFrame | None = None,
) -> DataFrame:
    """Add the project's creation date and deadline, joining on `project_col`.

    If `df` is an enriched `batch`, pass the batch to build the Bloom filter from its project ids.
    """
    dates = tables.projects.selectExpr(
        f"id AS {project_col}",
        "created AS project_created",
        "deadline AS project_deadline",
    )
    project_ids = (df if batch is None else batch).select(project_col)
    return lookup(df, bloom_prefilter(dates, project_ids), project_col, "left")


def get_project_funding(tables: Tables, batch: DataFrame | None = None) -> DataFrame:
    """Return the deadline, goal and pledged total for each project `id`.

    If `batch` is given, projects are Bloom-filtered on its ids and may include false positives.
    """
    projects, totals = tables.projects, tables.totals
    if batch is not None:
        projects, totals = map(KeyBloomFilter(batch.select("id")), (projects, totals))
    return with_totals(projects, totals).selectExpr(
        "id",
        "deadline AS project_deadline",
        "goal AS project_goal",
        "total AS project_total",
    )


def get_distinct_values(
    tables: Tables, table_names: Iterable[str], column: str
) -> DataFrame:
    """Return the distinct values of `column` across the given tables."""
    return union_all(tables[name].selectExpr(column) for name in table_names).distinct()
