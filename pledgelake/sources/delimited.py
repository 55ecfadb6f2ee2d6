"""Lossless CSV reading and writing that distinguishes null from the empty string.

Fields are separated by commas and quoted where needed, with quotes doubled. A null is an empty
field and the empty string is a pair of quotes. Quoted fields may span lines, so files are not
splittable: deliver large inputs as many files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.conditions import matching_labels
from pledgelake.schema import MONEY, to_ddl

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A cast alone would accept '2025' as a date, and would lose the third decimal of an amount.
_TYPE_PATTERNS = {
    "date": r"^\d{1,4}-\d{1,2}-\d{1,2}\z",
    MONEY: r"^[+-]?\d+(\.\d{0,2}0*)?\z",
}


def write_delimited(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV to a new folder."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_delimited(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read CSV files and cast them to the declared column types. Dates needn't be zero-padded.

    Bad records don't fail the read. A field that can't be cast is null and is listed in the array
    `unreadable`; `malformed` flags a record with too few or too many fields; and `raw` keeps the
    text of any such record.
    """
    # The parser substitutes this sentinel for an empty field; it can't collide with real data.
    null_sentinel = uuid.uuid4().hex
    raw_df = (
        spark.read.schema(to_ddl(dict.fromkeys([*columns, "_record"], "string")))
        .options(**_CSV_OPTIONS, multiLine=True, columnNameOfCorruptRecord="_record")
        .csv(folder, nullValue=null_sentinel)
    )

    def build_cast_expr(column: str) -> str:
        data_type, source_expr = columns[column], column
        if data_type == "date":
            source_expr = f"concat(repeat('0', 5 - instr({column}, '-')), {column})"
        cast_expr = f"try_cast({source_expr} AS {data_type})"
        if data_type in _TYPE_PATTERNS:
            return (
                f"if({column} RLIKE r'{_TYPE_PATTERNS[data_type]}', {cast_expr}, NULL)"
            )
        return cast_expr

    invalid_columns_expr = matching_labels(
        {
            column: f"{column} IS NOT NULL AND {build_cast_expr(column)} IS NULL"
            for column in columns
        }
    )
    json_expr = f"to_json(struct({', '.join(columns)}))"
    return raw_df.selectExpr("*", f"{invalid_columns_expr} AS unreadable").selectExpr(
        *(f"{build_cast_expr(column)} AS {column}" for column in columns),
        "unreadable",
        "_record IS NOT NULL AS malformed",
        f"coalesce(_record, if(size(unreadable) > 0, {json_expr}, NULL)) AS raw",
    )
