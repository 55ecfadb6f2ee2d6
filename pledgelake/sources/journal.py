"""The journal of writes that the site has received but not yet applied to the stored tables.

Writes are applied in `seq` order. Delivery is at least once, and rows with the same `seq` are
exact duplicates. Any field except `seq` and `sent` can be null or invalid.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pledgelake.schema import MONEY, TABLES
from pledgelake.sources.files import read_validated

JOURNAL_COLUMNS = {
    "seq": "bigint",
    "sent": "timestamp_ntz",
    "action": "string",
    "target": "string",
    "email": "string",
    "pid": "bigint",
    "eid": "bigint",
    "name": "string",
    "cc1": "string",
    "cc2": "string",
    "street": "string",
    "num": "string",
    "zip": "string",
    "country": "string",
    "kind": "string",
    "salary": MONEY,
    "verified": "date",
    "ptype": "string",
    "created": "date",
    "deadline": "date",
    "goal": MONEY,
    "names": "array<string>",
    "amounts": f"array<{MONEY}>",
    "posted": "timestamp_ntz",
    "message": "string",
    "backing": "date",
    "request": "date",
    "amount": MONEY,
    "decided": "date",
    "accepted": "boolean",
    "new_key": "string",
    "new_pid": "bigint",
}

_EMPLOYEE_ID_TABLES = ("employees", "project_types", "verifies")


def journal_field(table: str, column: str) -> str:
    """Map a table column to its journal field. Only `id` is renamed, to `eid` or `pid`."""
    if column != "id":
        return column
    return "eid" if table in _EMPLOYEE_ID_TABLES else "pid"


def fields_for(table_names: Iterable[str]) -> dict[str, str]:
    """Return the journal fields and types that cover all columns of the given tables."""
    return {
        journal_field(name, column): data_type
        for name in table_names
        for column, data_type in TABLES[name].columns.items()
    }


def to_table_exprs(table: str) -> list[str]:
    """Return SQL expressions that alias journal fields to the column names of `table`."""
    return [
        f"{journal_field(table, column)} AS {column}"
        for column in TABLES[table].columns
    ]


def to_journal_exprs(table: str) -> list[str]:
    """Return SQL expressions that alias the columns of `table` to their journal field names."""
    return [
        f"{column} AS {journal_field(table, column)}"
        for column in TABLES[table].columns
    ]


def key_fields(table: str) -> list[str]:
    """Return the journal fields for the primary key of `table`."""
    return [journal_field(table, column) for column in TABLES[table].key]


@dataclass(frozen=True)
class Action:
    """A write operation's target table and payload columns, using that table's column names."""

    table: str
    columns: tuple[str, ...]


_PROJECT_COLUMNS = ("id", "email", "ptype", "created", "name", "deadline", "goal")
_PLEDGE_COLUMNS = ("email", "name", "id", "backing", "request", "amount")
_USER_COLUMNS = ("email", "name", "cc1", "cc2")

INSERTS = {
    "add_user": Action(
        "users", (*_USER_COLUMNS, "street", "num", "zip", "country", "kind")
    ),
    "add_employee": Action("employees", ("id", "name", "salary")),
    "add_verification": Action("verifies", ("email", "id", "verified")),
    "add_type": Action("project_types", ("name", "id")),
    "add_project": Action("projects", (*_PROJECT_COLUMNS, "names", "amounts")),
    "add_update": Action("updates", ("posted", "id", "message")),
    "add_pledge": Action("backs", _PLEDGE_COLUMNS),
    "decide_refund": Action("refunds", ("email", "pid", "eid", "decided", "accepted")),
}
UPDATES = {
    "request_refund": Action("backs", ("email", "id", "request")),
    "edit_user": Action("users", _USER_COLUMNS),
    "edit_project": Action("projects", _PROJECT_COLUMNS),
    "edit_pledge": Action("backs", _PLEDGE_COLUMNS),
}
REKEYS = {
    "rekey_user": Action("users", ("email", "new_key")),
    "rekey_type": Action("project_types", ("name", "new_key")),
    "rekey_project": Action("projects", ("id", "new_pid")),
}
ACTIONS = {**INSERTS, **UPDATES, **REKEYS}

# A delete specifies its table in `target` and includes that table's primary key.
DELETE = "delete"
DELETE_FIELDS = ("target", "email", "name", "pid", "eid", "posted")

# A second journal holds single-row inserts for tables populated by sign-ups and project launches.
ROW_INSERT_TARGETS = ("users", "backers", "creators", "projects", "rewards")
ROW_INSERT_COLUMNS = {
    "seq": "bigint",
    "target": "string",
    **fields_for(ROW_INSERT_TARGETS),
}


@dataclass(frozen=True)
class JournalKind:
    """A journal's schema and discriminator column (`selector`). Each journal has its own `seq`."""

    name: str
    columns: Mapping[str, str]
    selector: str

    def path(self, folder: str, journal: str | None = None) -> str:
        """Return `journal` if given, otherwise the default journal path in `folder`."""
        return (
            str(journal)
            if journal
            else f"{str(folder).rstrip('/')}/{self.name}.parquet"
        )


SUBMISSIONS = JournalKind("submissions", JOURNAL_COLUMNS, "action")
ROW_INSERTS = JournalKind("row_inserts", ROW_INSERT_COLUMNS, "target")


def read_journal(
    spark: SparkSession,
    folder: str,
    journal: str | None = None,
    kind: JournalKind = SUBMISSIONS,
) -> DataFrame:
    return read_validated(spark, kind.path(folder, journal), kind.columns)


def select_action_rows(
    journal: DataFrame, action: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select `seq` and `columns` (default: the full payload) for an action, keeping duplicates."""
    if action == DELETE:
        payload_exprs = columns or DELETE_FIELDS
    else:
        payload_exprs = [
            f"{journal_field(ACTIONS[action].table, column)} AS {column}"
            for column in columns or ACTIONS[action].columns
        ]
    return journal.where(f"action = '{action}'").selectExpr("seq", *payload_exprs)


def pending(
    journal: DataFrame, action: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the result of `select_action_rows`, deduplicated to one row per write."""
    return select_action_rows(journal, action, columns).distinct()
