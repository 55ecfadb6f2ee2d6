"""A common key schema that lets multiple tables share a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pledgelake.functions.times import format_time
from pledgelake.schema import Table

# No key has two columns of the same type, so every key fits. Unused fields get a placeholder.
_KEY_FIELDS_BY_TYPE = {
    "string": ("key_text", "''"),
    "bigint": ("key_number", "0L"),
    "timestamp_ntz": ("key_time", "TIMESTAMP_NTZ '1970-01-01'"),
}
KEY_STRUCT_FIELDS = (
    "table_name",
    *(field for field, _ in _KEY_FIELDS_BY_TYPE.values()),
)


def build_key_struct(table: Table, values: Sequence[str] | None = None) -> str:
    """Build a `KEY_STRUCT_FIELDS` struct from SQL `values`, defaulting to the table's key columns.

    Key values keep their types, and a key containing a null never matches in a join on these fields.
    """
    exprs = dict(zip(get_key_fields(table), values or table.key, strict=True))
    fields = (
        f"{exprs.get(field, default)} AS {field}"
        for field, default in _KEY_FIELDS_BY_TYPE.values()
    )
    return f"struct('{table.name}' AS table_name, {', '.join(fields)})"


def get_key_fields(table: Table) -> list[str]:
    """Return the key struct fields that hold the table's primary key, in key column order."""
    return [_KEY_FIELDS_BY_TYPE[table.columns[column]][0] for column in table.key]


def concat_as_string(values: Sequence[str], types: Sequence[str]) -> str:
    """Concatenate typed SQL values into a '|'-delimited string, or null if any value is null."""
    string_exprs = [
        (
            format_time(value)
            if data_type == "timestamp_ntz"
            else f"CAST({value} AS string)"
        )
        for value, data_type in zip(values, types, strict=True)
    ]
    return "concat(" + ", '|', ".join(string_exprs) + ")"


def row_key(table: Table, values: Sequence[str] | None = None) -> str:
    """Build a string key from SQL `values`, defaulting to the table's key columns.

    The string is unambiguous within a table because every composite key ends in a number.
    """
    return concat_as_string(
        values or table.key, [table.columns[column] for column in table.key]
    )
