"""Pre-load validation of the journal.

A load reports only the first violation for each write. These checks report every violation of
a given type, so the sender can fix them all at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgelake.functions.conditions import (
    any_of,
    case_when,
    earns_role,
    is_one_of,
    matching_labels,
)
from pledgelake.functions.keys import (
    KEY_STRUCT_FIELDS,
    build_key_struct,
    get_key_fields,
    row_key,
)
from pledgelake.operators.joins import semi_join, union_all
from pledgelake.operators.lineage import materialize
from pledgelake.operators.screens import KeyBloomFilter
from pledgelake.policy import ROLE_KINDS
from pledgelake.schema import TABLES
from pledgelake.session import run_concurrently
from pledgelake.sources.journal import (
    INSERTS,
    UPDATES,
    journal_field,
    key_fields,
    read_journal,
)
from pledgelake.sources.tables import open_tables
from pledgelake.writes.rules import TIER_MINIMUMS


def not_null_violations(
    spark: SparkSession, data: str, *, journal: str | None = None
) -> DataFrame:
    """Return one row for each null required field in a pending insert."""
    conditions = {}
    for name, action in INSERTS.items():
        fields = (
            journal_field(action.table, column)
            for column in TABLES[action.table].required
        )
        conditions[name] = {field: f"{field} IS NULL" for field in fields}
    for column in TABLES["backers"].values:
        roles = [role for role in ROLE_KINDS if column in TABLES[role].required]
        conditions["add_user"][
            column
        ] = f"{column} IS NULL AND {any_of(map(earns_role, roles))}"
    conditions["add_project"]["names"] = "exists(names, tier -> tier IS NULL)"
    conditions["add_project"][
        "amounts"
    ] = f"exists({TIER_MINIMUMS}, min_amt -> min_amt IS NULL)"
    return _collect_findings(
        read_journal(spark, data, journal), conditions, "column_name"
    )


def check_violations(
    spark: SparkSession, data: str, *, journal: str | None = None
) -> DataFrame:
    """Return one row per pending insert or update and violated check constraint. Nulls pass."""
    conditions = {
        name: {check: f"NOT ({expr})" for check, expr in table.checks.items()}
        for name, action in {**INSERTS, **UPDATES}.items()
        if (table := TABLES[action.table]).checks
        and set(table.columns) <= set(action.columns)
    }
    for check, expr in TABLES["rewards"].checks.items():
        conditions["add_project"][
            check
        ] = f"exists({TIER_MINIMUMS}, min_amt -> NOT ({expr}))"
    return _collect_findings(
        read_journal(spark, data, journal), conditions, "check_name"
    )


def primary_key_violations(
    spark: SparkSession, data: str, *, journal: str | None = None
) -> DataFrame:
    """Find primary keys that would be duplicated if all pending inserts were appended unchecked.

    `stored` indicates whether the key already exists in the table. `offers` counts the pending
    inserts for the key, valid or not, and `first_seq` is the sequence number of the earliest.
    """
    tables = open_tables(spark, data)

    def build_key_expr(
        table: str, values: list[str] | None = None, when: str = "true"
    ) -> str:
        return f"if({when}, {build_key_struct(TABLES[table], values or key_fields(table))}, NULL)"

    key_exprs = {
        name: f"array({build_key_expr(action.table)})"
        for name, action in INSERTS.items()
    }
    role_keys = ", ".join(
        build_key_expr(role, when=earns_role(role)) for role in ROLE_KINDS
    )
    tier_keys = f"transform(coalesce(names, array()), tier -> {build_key_expr('rewards', ['tier', 'pid'])})"
    key_exprs["add_user"] += f" || array({role_keys})"
    key_exprs["add_project"] += f" || {tier_keys}"

    pending_keys = materialize(
        read_journal(spark, data, journal)
        .where(is_one_of("action", INSERTS))
        .selectExpr(
            "seq", "action", "email", "pid", "eid", "name", "posted", "kind", "names"
        )
        .distinct()
        .selectExpr("seq", f"inline({case_when('action', key_exprs)})")
        .dropna()
    )

    def prefilter_stored_keys(name: str) -> DataFrame:
        table = TABLES[name]
        bloom_filter = KeyBloomFilter(
            pending_keys.where(f"table_name = '{name}'").select(get_key_fields(table))
        )
        return bloom_filter(tables[name], table.key).selectExpr(
            f"{build_key_struct(table)} AS address"
        )

    # Flatten the struct after the union so Spark does not plan a separate join for each table.
    stored_keys = union_all(
        run_concurrently(spark, prefilter_stored_keys, TABLES).values()
    )
    stored_keys = stored_keys.selectExpr("inline(array(address))")
    row_key_exprs = {
        name: row_key(table, get_key_fields(table)) for name, table in TABLES.items()
    }
    return (
        union_all([pending_keys, semi_join(stored_keys, pending_keys.drop("seq"))])
        .groupBy(*KEY_STRUCT_FIELDS)
        .agg(
            F.expr("count(*) AS holders"),
            F.expr("count(seq) AS offers"),
            F.expr("min(seq) AS first_seq"),
        )
        .where("holders > 1")
        .withColumn("row_key", F.expr(case_when("table_name", row_key_exprs)))
        .selectExpr(
            "table_name", "row_key", "holders > offers AS stored", "offers", "first_seq"
        )
    )


def _collect_findings(
    journal: DataFrame, conditions: Mapping[str, Mapping[str, str]], label_column: str
) -> DataFrame:
    """Return the matching condition labels for each write in one scan, shuffling only violations."""
    has_violation = case_when(
        "action",
        {action: any_of(exprs.values()) for action, exprs in conditions.items()},
    )
    labels = case_when(
        "action",
        {action: matching_labels(exprs) for action, exprs in conditions.items()},
    )
    return (
        journal.where(is_one_of("action", conditions))
        .where(has_violation)
        .selectExpr("seq", "action", f"explode({labels}) AS {label_column}")
        .distinct()
    )
