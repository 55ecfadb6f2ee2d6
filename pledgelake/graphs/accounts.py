"""Account linkage through shared payment cards and successive email changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.operators.components import connected_components, resolve_chains
from pledgelake.operators.joins import lookup
from pledgelake.operators.lineage import materialize
from pledgelake.operators.ordered import RunningAggregate, with_running_aggregates
from pledgelake.reports.abuse import USER_CARDS
from pledgelake.sources.journal import pending, read_journal
from pledgelake.sources.tables import Data, open_tables


def shared_card_rings(spark: SparkSession, data: Data) -> DataFrame:
    """Find accounts linked directly or transitively by shared cards.

    `ring` is the smallest email in the connected component, which has `accounts` members and
    `cards` distinct cards. Shared cards are the nodes, and an account with two of them is an
    edge. This avoids a quadratic number of edges when many accounts share one card.
    """
    user_cards = open_tables(spark, data).users.selectExpr(
        "email", f"explode(array_distinct({USER_CARDS})) AS card"
    )
    shared_cards = (
        user_cards.groupBy("card").agg(expr("count(*) > 1 AS shared")).where("shared")
    )
    members = materialize(
        lookup(user_cards, shared_cards, "card", "left")
        .groupBy("email")
        .agg(
            expr("min(card) FILTER (WHERE shared) AS a"),
            expr("max(card) FILTER (WHERE shared) AS b"),
            expr("count_if(shared IS NULL) AS own_cards"),
        )
        .where("a IS NOT NULL")
    )
    components = connected_components(members).withColumnRenamed("node", "a")
    memberships = materialize(
        lookup(members, components, "a", "left").selectExpr(
            *members.columns, "coalesce(component, a) AS component"
        )
    )
    rings = (
        memberships.selectExpr("*", "posexplode(array(a, b)) AS (place, card)")
        .groupBy("component")
        .agg(
            expr("min(email) AS ring"),
            expr("count_if(place = 0) AS accounts"),
            expr("count(DISTINCT card) + sum(if(place = 0, own_cards, 0)) AS cards"),
        )
    )
    return lookup(memberships, rings, "component").selectExpr(
        "email", "ring", "accounts", "cards"
    )


def resolve_email_chains(
    spark: SparkSession, data: str, *, journal: str | None = None
) -> DataFrame:
    """Resolve each user's final email so that pending changes can be applied as one update.

    Each change links to the earliest later change from its new address. A chain can revisit an
    address or end where it began. Conditions that would block a change are not checked.
    """
    changes = pending(read_journal(spark, data, journal), "rekey_user").dropna()
    endpoints = changes.selectExpr(
        "*", "stack(2, email, false, new_key, true) AS (address, arrives)"
    )
    next_change = RunningAggregate("min", "if(arrives, NULL, seq)", later=True)
    links = (
        with_running_aggregates(
            endpoints, ["address"], ["seq", "arrives"], {"next": next_change}
        )
        .where("arrives")
        .selectExpr("email", "seq AS link", "next", "struct(new_key, seq) AS value")
    )
    return (
        resolve_chains(links)
        .groupBy("email")
        .agg(expr("min_by(struct(value, hops), link) AS chain"))
        .join(open_tables(spark, data).keys_of("users"), "email")
        .selectExpr(
            "email",
            "chain.value.new_key AS final_email",
            "CAST(chain.hops AS int) AS hops",
            "chain.value.seq AS last_seq",
        )
    )
