"""Update non-key columns by primary key.

A batch contains `seq`, the table's key and the columns to set. Every row is validated against
the tables as they were before the batch, and the latest accepted update per key is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pledgelake.functions.verdicts import IS_KEPT, with_verdict
from pledgelake.operators.joins import lookup
from pledgelake.operators.screens import narrowed
from pledgelake.schema import TABLES
from pledgelake.sources.tables import Changes, Patch, Tables
from pledgelake.writes import rules
from pledgelake.writes.context import get_project_funding, with_parents


def vet_updates(
    tables: Tables, batch: DataFrame, table: str, funding: DataFrame | None = None
) -> DataFrame:
    """Validate updates and add `previous`, a struct of the updated columns' stored values.

    Callers with many pledge batches can call `get_project_funding` once and pass it as `funding`.
    """
    key = TABLES[table].key
    changed = _changed_columns(batch, table)
    existing_df = tables[table].selectExpr(
        *(column for column in TABLES[table].columns if column not in changed),
        f"struct({', '.join(changed)}) AS previous",
        "true AS found",
    )
    df = batch
    if table == "backs":
        funding = get_project_funding(tables, batch) if funding is None else funding
        df = lookup(df, funding, "id", "left")
    df = lookup(df, narrowed(existing_df, batch.selectExpr(*key)), key, "left")
    df = with_parents(tables, df, rules.get_affected_foreign_keys(table, changed))
    ordered_rules = [
        *rules.length_rules(batch.columns),
        *rules.update_rules(table, changed),
    ]
    return with_verdict(df, ordered_rules, [*batch.columns, "previous"])


def get_latest_updates(vetted: DataFrame, table: str) -> DataFrame:
    """Return the latest accepted update per key, with its non-key columns in the struct `last`."""
    key = TABLES[table].key
    value_columns = ", ".join(column for column in vetted.columns if column not in key)
    return (
        vetted.where(IS_KEPT)
        .groupBy(*key)
        .agg(expr(f"max_by(struct({value_columns}), seq) AS last"))
    )


def with_final_value(vetted: DataFrame, table: str, column: str) -> DataFrame:
    """Add `final_<column>`, the target row's value after the whole batch is applied."""
    key = TABLES[table].key
    latest_df = (
        vetted.where(IS_KEPT)
        .groupBy(*key)
        .agg(expr(f"max_by({column}, seq) AS _value"), expr("true AS _updated"))
    )
    return lookup(vetted, latest_df, key, "left").selectExpr(
        *vetted.columns, f"if(_updated, _value, previous.{column}) AS final_{column}"
    )


def apply_updates(tables: Tables, vetted: DataFrame, table: str) -> Changes:
    key = list(TABLES[table].key)
    changed = _changed_columns(vetted, table)
    latest_df = get_latest_updates(
        vetted.selectExpr("seq", "outcome", *key, *changed), table
    )
    columns = [
        (
            f"if(last IS NULL, {column}, last.{column}) AS {column}"
            if column in changed
            else column
        )
        for column in TABLES[table].columns
    ]

    def merge_updates(df: DataFrame) -> DataFrame:
        return (
            df.join(latest_df, key, "left")
            .selectExpr(*columns)
            .selectExpr(*TABLES[table].typed)
        )

    return Changes(
        patched={table: Patch(vetted.where(IS_KEPT).select(key), merge_updates)}
    )


def _changed_columns(batch: DataFrame, table: str) -> list[str]:
    changed = [column for column in TABLES[table].values if column in batch.columns]
    if not changed:
        raise ValueError(f"an update of {table} must set one of {TABLES[table].values}")
    return changed
