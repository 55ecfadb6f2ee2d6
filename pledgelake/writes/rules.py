"""Validation rules for writes, in evaluation order.

Business rules run first and skip a write. Declared constraints run next and fail it: required
columns, checks, the primary key, foreign keys. Rules on child rows run last.

In addition to the write's own columns, the conditions use these columns derived from the tables:

    found, key_taken, blockers     the target row exists; the new key is in use; the number
                                   of rows that reference the target row
    has_<table>                    the parent or child in that table exists; null if not
    project_created, project_deadline, project_goal, project_total
    reward_min_amt, pledge_request
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pledgelake.functions.conditions import (
    any_null,
    any_of,
    earns_role,
    is_late_request,
)
from pledgelake.functions.verdicts import FAILED, REWRITTEN, SKIPPED, Rule
from pledgelake.policy import ROLE_KINDS
from pledgelake.schema import MONEY, TABLES, ForeignKey

NO_MATCH = Rule(SKIPPED, "no_match", "found IS NOT TRUE")
DUPLICATE_KEY = Rule(FAILED, "primary_key", "key_taken")
FOREIGN_KEY_RESTRICT = Rule(FAILED, "foreign_key", "blockers > 0")
_TOO_LONG = Rule(FAILED, "too_long", "too_long")

# A new pledge must fall within its project's dates and meet its reward's minimum amount.
OUTSIDE_WINDOW = Rule(
    SKIPPED,
    "window",
    "(backing >= project_created AND backing <= project_deadline) IS NOT TRUE",
)
BELOW_MINIMUM = Rule(SKIPPED, "minimum", "(amount >= reward_min_amt) IS NOT TRUE")

# A pledge can only be updated to request a refund from a funded, closed project.
PLEDGE_UPDATE_RULES = (
    NO_MATCH._replace(reason="no_pledge"),
    Rule(SKIPPED, "unfunded", "(project_total >= project_goal) IS NOT TRUE"),
    Rule(SKIPPED, "too_early", "(request > project_deadline) IS NOT TRUE"),
)

# A refund decision requires a request, and becomes a rejection unless that is known to be on time.
_DECISION_RULES = (
    Rule(SKIPPED, "no_request", "pledge_request IS NULL"),
    Rule(SKIPPED, "too_early", "decided < pledge_request"),
)
NO_PROJECT = Rule(
    SKIPPED, "no_project", "pledge_request IS NOT NULL AND project_deadline IS NULL"
)
_LATE = Rule(
    REWRITTEN,
    "late",
    f"{is_late_request('pledge_request', 'project_deadline')} IS NOT FALSE",
)
STORED_DECISION = f"if(outcome = '{REWRITTEN}', false, accepted)"

# The minimum amount of each tier in a new project's `names`; null past the end of `amounts`.
TIER_MINIMUMS = "transform(names, (tier, place) -> get(amounts, place))"


def length_rules(columns: Sequence[str]) -> list[Rule]:
    """Return the text length rule if the batch has a `too_long` column. It is evaluated first."""
    return [_TOO_LONG] if "too_long" in columns else []


def insert_rules(table: str) -> list[Rule]:
    """Return the rules for inserting a single row into a table."""
    required = TABLES[table].required
    pre_rules, post_rules = (), ()
    if table == "users":
        post_rules = (
            Rule(FAILED, "no_role", "has_backers IS NULL AND has_creators IS NULL"),
        )
    elif table == "projects":
        post_rules = (Rule(FAILED, "no_reward", "has_rewards IS NULL"),)
    elif table == "backs":
        pre_rules = (OUTSIDE_WINDOW, BELOW_MINIMUM)
    elif table == "refunds":
        pre_rules, post_rules = _DECISION_RULES, (_LATE,)
        accepted_expr = f"if({_LATE.applies}, false, accepted)"
        required = [
            accepted_expr if column == "accepted" else column for column in required
        ]
    return [*pre_rules, *_new_row_constraints(table, required), *post_rules]


def constraint_rules(table: str) -> list[Rule]:
    """Return only the declared constraints, for validating a previously stored row."""
    return _new_row_constraints(table, TABLES[table].required)


def signup_rules() -> list[Rule]:
    """Return the rules for inserting a user along with the role rows for its `kind`."""
    missing_address = (
        f"{earns_role('backers')} AND {any_null(['street', 'num', 'zip'])}"
    )
    return [
        *_new_row_constraints("users", TABLES["users"].required),
        Rule(FAILED, "no_role", f"{any_of(map(earns_role, ROLE_KINDS))} IS NOT TRUE"),
        Rule(FAILED, "no_address", any_of(["country IS NULL", missing_address])),
    ]


def launch_rules() -> list[Rule]:
    """Return the rules for inserting a project with the reward tiers in `names` and `amounts`."""
    invalid_tier_conditions = (
        "exists(names, tier -> tier IS NULL)",
        "size(array_distinct(names)) < size(names)",
        f"exists({TIER_MINIMUMS}, min_amt -> ({TABLES['rewards'].checks['min_amt']}) IS NOT TRUE)",
        f"exists({TIER_MINIMUMS}, min_amt -> NOT ({_fits_money_type('min_amt')}))",
    )
    return [
        *_new_row_constraints("projects", TABLES["projects"].required),
        Rule(FAILED, "no_reward", "names IS NULL OR size(names) = 0"),
        Rule(FAILED, "bad_reward", any_of(invalid_tier_conditions)),
    ]


def update_rules(table: str, columns: Sequence[str]) -> list[Rule]:
    """Return the rules for updating `columns` of the row with a given key."""
    return [
        *(PLEDGE_UPDATE_RULES if table == "backs" else (NO_MATCH,)),
        _not_null_rule(
            column for column in TABLES[table].required if column in columns
        ),
        _check_constraint_rule(table, columns),
        _foreign_key_rule(get_affected_foreign_keys(table, columns)),
    ]


def rekey_rules(new_key_column: str) -> list[Rule]:
    """Return the rules for changing a row's primary key to the value in `new_key_column`.

    `contested` is true when another change in the same batch has the same old or new key.
    """
    conflict_rule = Rule(FAILED, "conflict", "contested")
    return [
        NO_MATCH,
        _not_null_rule([new_key_column]),
        conflict_rule,
        DUPLICATE_KEY,
        FOREIGN_KEY_RESTRICT,
    ]


DELETE_RULES = (NO_MATCH, FOREIGN_KEY_RESTRICT)


def get_affected_foreign_keys(table: str, columns: Sequence[str]) -> list[ForeignKey]:
    """Return the table's foreign keys that an update to `columns` could violate."""
    return [fk for fk in TABLES[table].parents if set(fk.columns) & set(columns)]


def _new_row_constraints(table: str, required: Sequence[str]) -> list[Rule]:
    columns = TABLES[table].columns
    parents = TABLES[table].parents
    return [
        _not_null_rule(required),
        _check_constraint_rule(table, columns),
        DUPLICATE_KEY,
        _foreign_key_rule(parents),
    ]


def _not_null_rule(exprs: Iterable[str]) -> Rule:
    return Rule(FAILED, "not_null", any_null(exprs))


def _check_constraint_rule(table: str, columns: Iterable[str]) -> Rule:
    """Build a rule from the table's check constraints that reference any of `columns`."""
    written = set(columns)
    checks = [
        check
        for check in TABLES[table].checks.values()
        if written & set(re.split(r"\W", check))
    ]
    money_columns = (
        name for name, dtype in TABLES[table].columns.items() if dtype == MONEY
    )
    checks += [_fits_money_type(name) for name in money_columns if name in written]
    return Rule(FAILED, "check", any_of(f"NOT ({check})" for check in checks))


def _fits_money_type(amount: str) -> str:
    """Return a SQL predicate that is false if casting to MONEY is lossy (e.g. fractional cents)."""
    return f"try_cast({amount} AS {MONEY}) <=> {amount}"


def _foreign_key_rule(foreign_keys: Iterable[ForeignKey]) -> Rule:
    return Rule(
        FAILED, "foreign_key", any_null(f"has_{fk.parent}" for fk in foreign_keys)
    )
