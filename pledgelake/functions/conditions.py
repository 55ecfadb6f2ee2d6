"""Helpers for building SQL conditions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pledgelake.policy import REFUND_PERIOD_DAYS, ROLE_KINDS


def sql_date(day: date) -> str:
    """Format a date as a SQL literal, allowing predicate pushdown to the Parquet scan."""
    return f"DATE '{day.isoformat()}'"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. An empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def any_null(columns: Iterable[str]) -> str:
    return any_of(f"{column} IS NULL" for column in columns)


def is_one_of(column: str, values: Iterable[str]) -> str:
    """Build an IN condition from schema constants, such as action or table names."""
    literals = ", ".join(f"'{value}'" for value in values)
    return f"{column} IN ({literals})"


def earns_role(role: str) -> str:
    """Build a condition for sign-ups whose `kind` creates a row in the `role` table."""
    return is_one_of("kind", ROLE_KINDS[role])


def is_late_request(request: str = "request", deadline: str = "deadline") -> str:
    """Build a condition for requests made after the last day of the refund period."""
    return f"(datediff({request}, {deadline}) > {REFUND_PERIOD_DAYS})"


def case_when(column: str, exprs: Mapping[str, str]) -> str:
    """Build a CASE that maps string values of `column` to SQL expressions, defaulting to null."""
    cases = " ".join(f"WHEN '{value}' THEN {expr}" for value, expr in exprs.items())
    return f"CASE {column} {cases} END"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array expression containing the labels whose condition is true."""
    cases = ", ".join(
        f"if({expr}, '{label}', NULL)" for label, expr in conditions.items()
    )
    return f"CAST(array_compact(array({cases})) AS array<string>)"
