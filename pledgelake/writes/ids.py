"""Surrogate key generation for new rows without an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pledgelake.operators.ordered import with_row_number
from pledgelake.sources.tables import Tables


def with_ids(tables: Tables, batch: DataFrame, table: str) -> DataFrame:
    """Fill null `id`s with consecutive values in `seq` order and flag those rows as `assigned`.

    Generated ids are positive and greater than every id in the table or the batch, so they can't
    collide with an existing id.
    """
    existing_ids = tables[table].selectExpr("id").unionByName(batch.selectExpr("id"))
    max_id = existing_ids.selectExpr("greatest(max(id), 0L)").scalar()
    numbered = with_row_number(batch.where("id IS NULL"), [col("seq")], "_number")
    assigned = numbered.withColumn("id", max_id + col("_number"))
    return (
        batch.where("id IS NOT NULL")
        .selectExpr(*batch.columns, "false AS assigned")
        .unionByName(assigned.selectExpr(*batch.columns, "true AS assigned"))
    )
