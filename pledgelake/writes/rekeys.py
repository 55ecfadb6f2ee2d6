"""Primary key updates (user email, type name or project id) that cascade along foreign keys.

A batch contains `seq`, the table's key column and a column with the new key. Every row is
validated against the pre-batch table state, so chained updates and swaps need separate
batches, and updates that share an old or a new key all fail.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from pledgelake.functions.conditions import any_of
from pledgelake.functions.verdicts import IS_KEPT, with_verdict
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.lineage import materialize
from pledgelake.operators.screens import narrowed
from pledgelake.schema import TABLES
from pledgelake.sources.tables import Changes, Patch, Tables
from pledgelake.writes import rules


class KeyCascade(NamedTuple):
    """Columns, by table, that receive a key update (`followers`) or restrict it (`blockers`)."""

    followers: dict[str, str]
    blockers: dict[str, str]


def trace_key_cascade(table: str) -> KeyCascade:
    """Trace a table's key through the foreign keys. The table itself is first in `followers`."""
    (key,) = TABLES[table].key
    cascading, restricting = {table: key}, {}
    for parent in TABLES.values():
        for fk in parent.children:
            for child_col, parent_col in fk.pairs:
                if cascading.get(parent.name) == parent_col:
                    (cascading if fk.cascades else restricting)[fk.child] = child_col
    return KeyCascade(cascading, restricting)


def vet_rekeys(
    tables: Tables, batch: DataFrame, table: str, new: str = "new_key"
) -> DataFrame:
    """Validate key updates. `<child>_moved` counts the child rows that each update cascades to."""
    (old,) = TABLES[table].key
    cascading, restricting = trace_key_cascade(table)
    child_tables = [name for name in cascading if name != table]
    pk_tables = [
        name for name, column in cascading.items() if column in TABLES[name].key
    ]

    # For each key value in the batch, a single aggregation counts its rows in each table and
    # the updates that use it as their old or new key.
    batch_keys = batch.selectExpr(
        f"stack(2, {old}, 'olds', {new}, 'news') AS (value, place)"
    )
    stored_keys = union_all(
        tables[name].selectExpr(f"{column} AS value", f"'{name}' AS place")
        for name, column in {**cascading, **restricting}.items()
    )
    sources = ["olds", "news", *cascading, *restricting]
    count_exprs = (
        expr(f"count_if(place = '{source}') AS {source}") for source in sources
    )
    references = batch_keys.unionByName(
        narrowed(stored_keys, batch_keys.selectExpr("value"))
    )
    reference_counts = materialize(references.groupBy("value").agg(*count_exprs))
    old_key_stats = reference_counts.selectExpr(
        f"value AS {old}",
        "olds",
        f"{table} > 0 AS found",
        f"{' + '.join(restricting) or 0} AS blockers",
        *child_tables,
    )
    new_key_stats = reference_counts.selectExpr(
        f"value AS {new}",
        "news",
        f"{any_of(f'{name} > 0' for name in pk_tables)} AS key_taken",
    )
    enriched = lookup(
        lookup(batch, old_key_stats, old, "left"), new_key_stats, new, "left"
    ).selectExpr("*", "olds > 1 OR news > 1 AS contested")
    return with_verdict(
        enriched, rules.rekey_rules(new), [*batch.columns, *child_tables]
    ).selectExpr(
        *batch.columns,
        "outcome",
        "reason",
        *(f"if({IS_KEPT}, {name}, 0L) AS {name}_moved" for name in child_tables),
    )


def apply_rekeys(
    tables: Tables, vetted: DataFrame, table: str, new: str = "new_key"
) -> Changes:
    (old,) = TABLES[table].key
    accepted = vetted.where(IS_KEPT)

    def build_patch(key_col: str) -> Patch:
        key_mapping = accepted.selectExpr(f"{old} AS {key_col}", f"{new} AS _renamed")

        def remap_keys(df: DataFrame) -> DataFrame:
            joined = lookup(df, key_mapping, key_col, "left")
            return joined.withColumn(key_col, coalesce("_renamed", key_col)).select(
                df.columns
            )

        return Patch(key_mapping.select(key_col), remap_keys)

    cascading = trace_key_cascade(table).followers
    return Changes(
        patched={name: build_patch(column) for name, column in cascading.items()}
    )
