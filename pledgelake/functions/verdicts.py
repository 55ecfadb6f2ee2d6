"""Ordered validation rules that assign one outcome and one reason to each write."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from pledgelake.functions.conditions import any_of, case_when, is_one_of

ACCEPTED = "accepted"
REWRITTEN = "rewritten"
SKIPPED = "skipped"
FAILED = "failed"

KEPT_OUTCOMES = (ACCEPTED, REWRITTEN)
IS_KEPT = is_one_of("outcome", KEPT_OUTCOMES)


class Rule(NamedTuple):
    """The outcome and reason assigned to a write when the SQL condition `applies` is true.

    A write is `skipped` when a business rule rejects it, `failed` when it violates a schema
    constraint, and `rewritten` when it is modified before being stored.
    """

    outcome: str
    reason: str
    applies: str


def passes_rules(rules: Sequence[Rule], but: Rule) -> str:
    """Build a condition that is true when no rule other than `but` rejects the row."""
    reject_rules = (
        rule for rule in rules if rule != but and rule.outcome not in KEPT_OUTCOMES
    )
    return f"{any_of(rule.applies for rule in reject_rules)} IS NOT TRUE"


def first_matching_reason(rules: Sequence[Rule]) -> str:
    branches = " ".join(f"WHEN {rule.applies} THEN '{rule.reason}'" for rule in rules)
    return f"CASE {branches} ELSE 'ok' END"


def outcome_for_reason(rules: Sequence[Rule]) -> str:
    """Build an expression that maps the `reason` column to its outcome."""
    outcomes = {rule.reason: f"'{rule.outcome}'" for rule in rules}
    return f"coalesce({case_when('reason', outcomes)}, '{ACCEPTED}')"


def with_verdict(
    df: DataFrame, rules: Sequence[Rule], columns: Sequence[str]
) -> DataFrame:
    """Select `columns` and add the `outcome` and `reason` of the first matching rule."""
    with_reason = df.selectExpr(*columns, f"{first_matching_reason(rules)} AS reason")
    return with_reason.selectExpr(
        *columns, f"{outcome_for_reason(rules)} AS outcome", "reason"
    )
