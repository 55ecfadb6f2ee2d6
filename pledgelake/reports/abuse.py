"""Abuse detection reports: self-backing, duplicate accounts and mutual backing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.operators.funding import with_totals
from pledgelake.operators.joins import lookup, semi_join
from pledgelake.operators.lineage import materialize
from pledgelake.sources.tables import Data, open_tables

# A user's payment card tokens, excluding null and empty values.
USER_CARDS = "array_compact(array(nullif(cc1, ''), nullif(cc2, '')))"


def self_backing(spark: SparkSession, data: Data) -> DataFrame:
    """Find projects backed by their own creator or by accounts sharing a card with the creator.

    `decisive` is true if the project met its goal only because of those insider pledges.
    Cards are compared per pledge, so a card shared by many accounts causes no join explosion.
    """
    tables = open_tables(spark, data)
    user_cards = tables.users.selectExpr("email", f"{USER_CARDS} AS cards")
    creators = lookup(
        tables.projects.selectExpr("id", "email"), user_cards, "email", "left"
    )
    creators = creators.selectExpr("id", "email AS creator", "cards AS creator_cards")
    pledges = lookup(lookup(tables.backs, user_cards, "email", "left"), creators, "id")
    insider_totals = (
        pledges.where("email = creator OR arrays_overlap(cards, creator_cards)")
        .groupBy("id")
        .agg(expr("count(*) AS inside_pledges"), expr("sum(amount) AS inside_total"))
    )
    return insider_totals.join(
        with_totals(tables.projects, tables.totals), "id"
    ).selectExpr(
        "id",
        "inside_pledges",
        "inside_total",
        "total",
        "funded AND total - inside_total < goal AS decisive",
    )


def duplicate_accounts(spark: SparkSession, data: Data) -> DataFrame:
    """Find accounts whose emails differ only in ASCII case or leading and trailing spaces.

    `survivor` is the account to keep in a merge: the earliest verified, then the smallest email.
    `clashes` counts an account's pledges to projects also backed by one of its duplicates.
    """
    tables = open_tables(spark, data)
    canonical_expr = f"translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}')"
    accounts = tables.users.selectExpr("email", f"{canonical_expr} AS canonical")
    # Prefilter using non-canonical emails: they are rare, and every duplicate group has one.
    candidates = semi_join(
        accounts, accounts.where("email <> canonical").selectExpr("canonical")
    )
    duplicate_groups = (
        candidates.join(tables.verifies, "email", "left")
        .groupBy("canonical")
        .agg(
            expr("min(struct(verified IS NULL, verified, email)).email AS survivor"),
            expr("count(*) AS accounts"),
        )
        .where("accounts > 1")
    )
    duplicates = materialize(lookup(candidates, duplicate_groups, "canonical"))
    pledges = lookup(
        tables.keys_of("backs"), duplicates.selectExpr("email", "canonical"), "email"
    )
    conflict_flags = pledges.groupBy("canonical", "id").agg(
        expr("count(*) > 1 AS clash")
    )
    pledge_counts = (
        lookup(pledges, conflict_flags, ["canonical", "id"])
        .groupBy("email")
        .agg(expr("count(*) AS pledges"), expr("count_if(clash) AS clashes"))
    )
    return duplicates.join(pledge_counts, "email", "left").fillna(
        0, ["pledges", "clashes"]
    )


def mutual_backing(spark: SparkSession, data: Data) -> DataFrame:
    """Find pairs of creators who back each other. `since` is the date it became mutual."""
    tables = open_tables(spark, data)
    creator_pledges = semi_join(tables.backs, tables.projects.selectExpr("email"))
    pledges = lookup(
        creator_pledges, tables.projects.selectExpr("id", "email AS creator"), "id"
    )
    a_to_b = "FILTER (WHERE email < creator)"
    b_to_a = "FILTER (WHERE email > creator)"
    return (
        pledges.groupBy(
            expr("least(email, creator) AS email_a"),
            expr("greatest(email, creator) AS email_b"),
        )
        .agg(
            expr(f"sum(amount) {a_to_b} AS a_to_b"),
            expr(f"sum(amount) {b_to_a} AS b_to_a"),
            expr("count(*) AS pledges"),
            expr(f"greatest(min(backing) {a_to_b}, min(backing) {b_to_a}) AS since"),
        )
        .where("a_to_b IS NOT NULL AND b_to_a IS NOT NULL")
    )
