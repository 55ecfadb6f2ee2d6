"""Deletes by key, rejected while another row references the target (ON DELETE RESTRICT).

Every delete is validated against the pre-batch table state, so a child deleted in the same batch
still blocks its parent's delete, and no delete can leave an orphan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pledgelake.functions.conditions import case_when
from pledgelake.functions.keys import KEY_STRUCT_FIELDS, build_key_struct
from pledgelake.functions.verdicts import FAILED, IS_KEPT, with_verdict
from pledgelake.operators.joins import lookup, semi_join, union_all
from pledgelake.operators.lineage import materialize_with_metrics
from pledgelake.operators.screens import KeyBloomFilter, narrowed, apply_bloom_filters
from pledgelake.schema import TABLES
from pledgelake.session import run_concurrently
from pledgelake.sources.journal import key_fields
from pledgelake.sources.tables import Changes, Tables
from pledgelake.writes import rules

# Child tables included in a cascading project delete.
_PROJECT_CHILD_TABLES = ("rewards", "updates")


def vet_deletes(tables: Tables, batch: DataFrame) -> DataFrame:
    """Validate deletes across any mix of tables. `blockers` counts the referencing rows.

    Each row has its table name in `target` and its key in the journal's key fields. Each table is
    Bloom-filtered on its own key columns, then all tables share a single join and aggregation.
    """
    key_structs = {
        name: build_key_struct(table, key_fields(name))
        for name, table in TABLES.items()
    }
    keyed_batch, metrics = materialize_with_metrics(
        batch.selectExpr("*", f"inline(array({case_when('target', key_structs)}))"),
        tables="collect_set(table_name)",
    )
    # If no delete targets a table, scan the smallest one to keep the query plan the same.
    references = _get_key_references(
        tables, keyed_batch, metrics["tables"] or ["project_types"]
    )
    reference_counts = (
        semi_join(references, keyed_batch.select(*KEY_STRUCT_FIELDS))
        .groupBy(*KEY_STRUCT_FIELDS)
        .agg(
            expr("bool_or(is_target) AS found"),
            expr("count_if(NOT is_target) AS blockers"),
        )
    )
    enriched = lookup(keyed_batch, reference_counts, KEY_STRUCT_FIELDS, "left")
    return with_verdict(
        enriched, rules.DELETE_RULES, [*batch.columns, "blockers"]
    ).withColumn("blockers", expr(f"if(outcome = '{FAILED}', blockers, 0L)"))


def apply_deletes(tables: Tables, vetted: DataFrame) -> Changes:
    accepted = vetted.where(IS_KEPT)
    # Accepted deletes only target declared tables, so this collects at most eleven rows.
    targets = sorted(
        row.target for row in accepted.selectExpr("target").distinct().collect()
    )

    def get_delete_keys(name: str) -> DataFrame:
        return (
            accepted.where(f"target = '{name}'")
            .select(key_fields(name))
            .toDF(*TABLES[name].key)
        )

    return Changes(removed={name: get_delete_keys(name) for name in targets})


def vet_project_removals(tables: Tables, ids: DataFrame) -> DataFrame:
    """Validate project deletes that cascade to rewards and updates. Expects distinct `id` values.

    Pledges still block a delete. The counts report the rows it would remove or that block it.
    """
    table_names = ("projects", "backs", *_PROJECT_CHILD_TABLES)
    reference_counts = (
        union_all(
            tables[name].selectExpr("id", f"'{name}' AS place") for name in table_names
        )
        .transform(narrowed, ids)
        .groupBy("id")
        .agg(*(expr(f"count_if(place = '{name}') AS {name}") for name in table_names))
    )
    enriched = ids.join(reference_counts, "id", "left").selectExpr(
        "*", "projects > 0 AS found", "backs AS blockers"
    )
    return with_verdict(enriched, rules.DELETE_RULES, ["id", *table_names]).selectExpr(
        "id",
        "outcome",
        "reason",
        *(
            f"if({IS_KEPT}, {name}, 0L) AS {name}_deleted"
            for name in _PROJECT_CHILD_TABLES
        ),
        f"if(outcome = '{FAILED}', backs, 0L) AS blocking_pledges",
    )


def apply_project_removals(tables: Tables, vetted: DataFrame) -> Changes:
    ids = vetted.where(IS_KEPT).selectExpr("id")
    return Changes(removed=dict.fromkeys(("projects", *_PROJECT_CHILD_TABLES), ids))


def _get_key_references(
    tables: Tables, batch: DataFrame, targets: Iterable[str]
) -> DataFrame:
    """Return each key the batch may target, once for the row itself and once per child row."""
    bloom_filters = {}
    key_columns_by_source = defaultdict(dict)
    for name in sorted(targets):
        bloom_filters[name] = KeyBloomFilter(
            batch.where(f"target = '{name}'").select(key_fields(name))
        )
        key_columns_by_source[name][name] = TABLES[name].key
        for fk in TABLES[name].children:
            key_columns_by_source[fk.child][name] = fk.columns

    def scan_table(source: str) -> DataFrame:
        keys = key_columns_by_source[source].items()
        candidates = apply_bloom_filters(
            tables[source], ((bloom_filters[name], columns) for name, columns in keys)
        )
        key_structs = ", ".join(
            build_key_struct(TABLES[name], columns) for name, columns in keys
        )
        return candidates.selectExpr(
            f"array({key_structs}) AS addresses", f"'{source}' AS source"
        )

    references = union_all(
        run_concurrently(batch.sparkSession, scan_table, key_columns_by_source).values()
    )
    exploded = references.selectExpr("inline(addresses)", "source")
    return exploded.selectExpr(*KEY_STRUCT_FIELDS, "table_name = source AS is_target")
