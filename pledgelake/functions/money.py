"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

MONEY_TOTAL = "decimal(28,2)"

_DIGITS_PER_STEP = 10**18


def total_or_zero(amount: str) -> str:
    """Cast an amount to `MONEY_TOTAL`, replacing null with zero."""
    return f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL})"


def ratio_sort_key(total: str, goal: str) -> str:
    """Build a sort key that preserves the exact ordering of `total / goal`.

    Both decimal and floating-point division can round distinct ratios to the same value. Goals
    are below 10^18 cents, so distinct ratios differ by more than 10^-36, and long division to 36
    decimal places is enough to distinguish them.
    """
    divisor = f"CAST({goal} * 100 AS decimal(18,0))"
    high_dividend = (
        f"CAST({total} % {goal} * 100 AS decimal(18,0)) * {_DIGITS_PER_STEP}BD"
    )
    low_dividend = f"({high_dividend}) % {divisor} * {_DIGITS_PER_STEP}BD"
    return (
        f"struct(({total} - {total} % {goal}) / {goal} AS whole,"
        f" ({high_dividend}) div {divisor} AS high, ({low_dividend}) div {divisor} AS low)"
    )
