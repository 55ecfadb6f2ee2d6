"""Inserts of single-table rows, sign-ups with their roles, and projects with their reward tiers.

A batch behaves as if its rows were inserted one by one in `seq` order. For each key, the first
row that passes all other rules is accepted; a rejected row doesn't reserve its key.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from pledgelake.functions.conditions import earns_role
from pledgelake.functions.verdicts import IS_KEPT, Rule, passes_rules, with_verdict
from pledgelake.operators.joins import lookup, with_match_flag, union_all
from pledgelake.operators.lineage import materialize
from pledgelake.operators.screens import (
    KeyBloomFilter,
    exceeds_broadcast_threshold,
    bloom_prefilter,
)
from pledgelake.policy import ROLE_KINDS
from pledgelake.schema import TABLES
from pledgelake.sources.tables import Changes, Tables
from pledgelake.writes import rules
from pledgelake.writes.context import (
    get_distinct_values,
    with_parents,
    with_project_dates,
    mask_later_parents,
)


def vet_inserts(
    tables: Tables,
    batch: DataFrame,
    table: str,
    first: Sequence[Rule] = (),
    added: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate inserts into one table, evaluating the `first` rules before the table's own.

    Rewritten rows are returned with the values to store.

    A user requires a role and a project requires a reward, so standalone inserts pass only if
    those rows already exist. `vet_signups` and `vet_launches` handle parent and children together.

    `added` maps table names to the stored rows that came from the same journal, with their `seq`.
    These rows only satisfy the foreign keys of later writes.
    """
    batch = _materialize_if_large(batch)
    foreign_keys = TABLES[table].parents
    enriched = mask_later_parents(
        with_parents(tables, batch, foreign_keys), foreign_keys, added or {}
    )
    if table == "users":
        bloom_filter = KeyBloomFilter(batch.select("email"))
        for role in ROLE_KINDS:
            enriched = with_match_flag(
                enriched, bloom_filter(tables.keys_of(role)), f"has_{role}"
            )
    elif table == "projects":
        ids_with_rewards = bloom_prefilter(
            get_distinct_values(tables, ["rewards"], "id"), batch.select("id")
        )
        enriched = with_match_flag(enriched, ids_with_rewards, "has_rewards")
    elif table == "backs":
        enriched = with_project_dates(tables, enriched, "id", batch)
    elif table == "refunds":
        enriched = with_project_dates(tables, enriched, "pid", batch)
    validated = _resolve_key_conflicts(
        batch, enriched, tables.keys_of(table), [*first, *rules.insert_rules(table)]
    )
    if table == "refunds":
        return validated.withColumn("accepted", expr(rules.STORED_DECISION))
    return validated


def validate_constraints(tables: Tables, batch: DataFrame, table: str) -> DataFrame:
    """Validate rows against a table's declared constraints, without applying business rules.

    For a large batch, only the keys and the rows that may violate a key constraint are shuffled.
    The remaining rows have valid foreign keys and a unique key, so they need no shuffle.
    """
    foreign_keys = TABLES[table].parents
    constraints = rules.constraint_rules(table)

    def validate_with_joins(df: DataFrame) -> DataFrame:
        enriched = with_parents(tables, df, foreign_keys)
        return _resolve_key_conflicts(df, enriched, tables.keys_of(table), constraints)

    if not exceeds_broadcast_threshold(batch):
        return validate_with_joins(batch)
    may_violate = _may_violate_key_constraints(tables, batch, table)
    valid_key_rows = batch.where(~may_violate).selectExpr(
        "*", "false AS key_taken", *(f"true AS has_{fk.parent}" for fk in foreign_keys)
    )
    validated = with_verdict(
        valid_key_rows,
        [*rules.length_rules(batch.columns), *constraints],
        batch.columns,
    )
    return validated.unionByName(
        validate_with_joins(materialize(batch.where(may_violate)))
    )


def apply_inserts(tables: Tables, vetted: DataFrame, table: str) -> Changes:
    return Changes(
        appended={table: vetted.where(IS_KEPT).selectExpr(*TABLES[table].typed)}
    )


def vet_signups(tables: Tables, batch: DataFrame) -> DataFrame:
    """Validate sign-ups, each with user columns, a backer address and a `kind` that sets roles."""
    batch = _materialize_if_large(batch)
    existing_emails = get_distinct_values(tables, ["users", *ROLE_KINDS], "email")
    return _resolve_key_conflicts(batch, batch, existing_emails, rules.signup_rules())


def apply_signups(tables: Tables, vetted: DataFrame) -> Changes:
    accepted = vetted.where(IS_KEPT)
    inserts = {
        "users": accepted,
        **{role: accepted.where(earns_role(role)) for role in ROLE_KINDS},
    }
    return Changes(
        appended={
            name: df.selectExpr(*TABLES[name].typed) for name, df in inserts.items()
        }
    )


def vet_launches(tables: Tables, batch: DataFrame) -> DataFrame:
    """Validate new projects with reward tiers in the parallel arrays `names` and `amounts`.

    Extra amounts are ignored. One invalid tier fails the whole project.
    """
    batch = _materialize_if_large(batch)
    enriched = with_parents(tables, batch, TABLES["projects"].parents)
    existing_ids = get_distinct_values(tables, ["projects", "rewards"], "id")
    return _resolve_key_conflicts(batch, enriched, existing_ids, rules.launch_rules())


def apply_launches(tables: Tables, vetted: DataFrame) -> Changes:
    accepted = vetted.where(IS_KEPT)
    tiers = accepted.selectExpr(
        "id", f"inline(arrays_zip(names, {rules.TIER_MINIMUMS})) AS (name, min_amt)"
    )
    return Changes(
        appended={
            "projects": accepted.selectExpr(*TABLES["projects"].typed),
            "rewards": tiers.selectExpr(*TABLES["rewards"].typed),
        }
    )


def _may_violate_key_constraints(
    tables: Tables, batch: DataFrame, table: str
) -> Column:
    """Build a predicate matching rows with a duplicate or existing key, or a missing parent.

    A few false positives are possible. Parents are joined by value, so hash collisions can't
    cause false negatives.
    """
    key_columns = TABLES[table].key
    foreign_keys = TABLES[table].parents
    key_hashes = [
        xxhash64(*key_columns),
        *(xxhash64(lit(fk.parent), *fk.columns) for fk in foreign_keys),
    ]
    all_keys = batch.select(*key_columns).unionByName(tables.keys_of(table))
    violations = [
        all_keys.groupBy(key_hashes[0].alias("mark"))
        .count()
        .where("count > 1")
        .select("mark")
    ]
    for fk, fk_hash in zip(foreign_keys, key_hashes[1:], strict=True):
        fk_values = batch.select(*fk.columns).distinct()
        parent_keys = tables.parent_keys(fk).selectExpr("*", "true AS known")
        # An anti-join would be pushed below the `distinct` and shuffle one value per input row.
        orphan_keys = fk_values.join(parent_keys, list(fk.columns), "left").where(
            "known IS NULL"
        )
        violations.append(orphan_keys.select(fk_hash.alias("mark")))
    bloom_filter = KeyBloomFilter(materialize(union_all(violations)))
    return reduce(operator.or_, map(bloom_filter.may_hold, key_hashes))


def _materialize_if_large(batch: DataFrame) -> DataFrame:
    """Materialize a large batch so each Bloom filter and join doesn't repeat its input shuffle."""
    return materialize(batch) if exceeds_broadcast_threshold(batch) else batch


def _resolve_key_conflicts(
    batch: DataFrame,
    enriched: DataFrame,
    stored_keys: DataFrame,
    ordered_rules: Sequence[Rule],
) -> DataFrame:
    """Find the first valid row for each key, then add the validation result to every row.

    `enriched` is the batch plus the lookup columns the rules need. A grouped minimum is partially
    aggregated before the shuffle, which avoids skew: a window would send all retries of one key,
    or all rows with a null key, to a single task.
    """
    key_columns = stored_keys.columns
    ordered_rules = [*rules.length_rules(batch.columns), *ordered_rules]
    if enriched is not batch and exceeds_broadcast_threshold(batch):
        enriched = materialize(enriched)
    passing_expr = f"{passes_rules(ordered_rules, but=rules.DUPLICATE_KEY)} AS passing"
    candidates = enriched.selectExpr(*key_columns, "seq", passing_expr)
    conflicts = (
        union_all(
            [candidates, bloom_prefilter(stored_keys, batch.selectExpr(*key_columns))]
        )
        .groupBy(*key_columns)
        .agg(
            expr("min(if(passing, seq, NULL)) AS first_seq"),
            expr("bool_or(passing IS NULL) AS is_stored"),
            expr("count(*) AS claimants"),
        )
        .where("claimants > 1")
    )
    flagged = lookup(enriched, conflicts, key_columns, "left").selectExpr(
        "*", "is_stored OR first_seq < seq AS key_taken"
    )
    return with_verdict(flagged, ordered_rules, batch.columns)
