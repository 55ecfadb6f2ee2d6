"""Declarative schemas and constraints for the site's eleven tables.

Readers, audits and writers all use these definitions, so a new column, check constraint or foreign
key only needs to be added here.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

MONEY = "decimal(18,2)"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Table:
    """The schema and constraints of a stored table.

    Attributes:
        columns: column name to SQL type, in stored order.
        key: the primary key.
        optional: the nullable columns.
        checks: check constraint name to SQL condition. Only false is a violation; null passes.
        max_chars: maximum string lengths for the stricter, opt-in variant of the schema.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    max_chars: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def typed(self) -> list[str]:
        """Expressions that cast each column to its declared type."""
        return [
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in self.columns.items()
        ]

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def parents(self) -> list[ForeignKey]:
        """The foreign keys defined on this table."""
        return [fk for fk in FOREIGN_KEYS if fk.child == self.name]

    @property
    def children(self) -> list[ForeignKey]:
        """The foreign keys that reference this table."""
        return [fk for fk in FOREIGN_KEYS if fk.parent == self.name]


@dataclass(frozen=True)
class ForeignKey:
    """Columns of `child` that reference the primary key of `parent`.

    Updates to the parent key propagate if `cascades` is true, and are rejected otherwise.
    """

    child: str
    columns: tuple[str, ...]
    parent: str
    cascades: bool = False

    @property
    def pairs(self) -> list[tuple[str, str]]:
        """Pairs of child column and referenced parent column."""
        return list(zip(self.columns, TABLES[self.parent].key))

    @property
    def parent_key(self) -> list[str]:
        """Expressions that alias the parent's key columns to the child's column names."""
        return [f"{parent_col} AS {child_col}" for child_col, parent_col in self.pairs]


# Parent tables are listed before their children.
TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        Table(
            "employees",
            {"id": "bigint", "name": "string", "salary": MONEY},
            key=("id",),
            checks={"salary": "salary > 0"},
            max_chars={"name": 50},
        ),
        Table(
            "project_types",
            {"name": "string", "id": "bigint"},
            key=("name",),
            max_chars={"name": 50},
        ),
        Table(
            "users",
            {"email": "string", "name": "string", "cc1": "string", "cc2": "string"},
            key=("email",),
            optional=("cc2",),
            checks={"cards": "cc1 <> cc2"},
            max_chars={"email": 50, "name": 50, "cc1": 19, "cc2": 19},
        ),
        Table(
            "verifies",
            {"email": "string", "id": "bigint", "verified": "date"},
            key=("email",),
            max_chars={"email": 50},
        ),
        Table(
            "backers",
            {
                "email": "string",
                "street": "string",
                "num": "string",
                "zip": "string",
                "country": "string",
            },
            key=("email",),
            max_chars={"email": 50, "street": 20, "num": 7, "zip": 6, "country": 20},
        ),
        Table(
            "creators",
            {"email": "string", "country": "string"},
            key=("email",),
            max_chars={"email": 50, "country": 20},
        ),
        Table(
            "projects",
            {
                "id": "bigint",
                "email": "string",
                "ptype": "string",
                "created": "date",
                "name": "string",
                "deadline": "date",
                "goal": MONEY,
            },
            key=("id",),
            checks={"deadline": "deadline >= created", "goal": "goal > 0"},
            max_chars={"email": 50, "ptype": 50, "name": 50},
        ),
        Table(
            "updates",
            {"posted": "timestamp_ntz", "id": "bigint", "message": "string"},
            key=("posted", "id"),
        ),
        Table(
            "rewards",
            {"name": "string", "id": "bigint", "min_amt": MONEY},
            key=("name", "id"),
            checks={"min_amt": "min_amt > 0"},
            max_chars={"name": 20},
        ),
        Table(
            "backs",
            {
                "email": "string",
                "name": "string",
                "id": "bigint",
                "backing": "date",
                "request": "date",
                "amount": MONEY,
            },
            key=("email", "id"),
            optional=("request",),
            checks={"amount": "amount > 0"},
            max_chars={"email": 50, "name": 20},
        ),
        Table(
            "refunds",
            {
                "email": "string",
                "pid": "bigint",
                "eid": "bigint",
                "decided": "date",
                "accepted": "boolean",
            },
            key=("email", "pid"),
            max_chars={"email": 50},
        ),
    )
}

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("project_types", ("id",), "employees"),
    ForeignKey("verifies", ("email",), "users"),
    ForeignKey("verifies", ("id",), "employees"),
    ForeignKey("backers", ("email",), "users", cascades=True),
    ForeignKey("creators", ("email",), "users", cascades=True),
    ForeignKey("projects", ("email",), "creators", cascades=True),
    ForeignKey("projects", ("ptype",), "project_types", cascades=True),
    ForeignKey("updates", ("id",), "projects", cascades=True),
    ForeignKey("rewards", ("id",), "projects", cascades=True),
    ForeignKey("backs", ("email",), "backers"),
    ForeignKey("backs", ("name", "id"), "rewards"),
    ForeignKey("refunds", ("eid",), "employees"),
    ForeignKey("refunds", ("email", "pid"), "backs"),
)


def group_by_dependency_level(
    table_names: Collection[str],
) -> Iterator[tuple[str, ...]]:
    """Yield the given tables grouped by topological level, parents before their children."""
    sorter = TopologicalSorter(
        {
            name: {fk.parent for fk in TABLES[name].parents} & set(table_names)
            for name in table_names
        }
    )
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)
