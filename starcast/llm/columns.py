"""Helpers for adding result columns to a DataFrame with arbitrary column names.

All operators follow the same convention: a result column replaces an input column of the same name, and
intermediate columns never collide with input columns.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, translate

ROW_COLUMN = "row"


def pack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack each input row into a struct named ``row`` and add the given intermediate columns."""
    return rows.select(
        struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns packed by :func:`pack_rows` and append the result columns."""
    retained_names = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in results
    ]
    input_columns = (col(ROW_COLUMN)[name].alias(name) for name in retained_names)
    return rows.select(
        *input_columns, *(column.alias(name) for name, column in results.items())
    )


def text_or_empty(text: Column | str) -> Column:
    """Make text safe to decode in tasks: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nulls_last_key(value: Column | str) -> Column:
    """Build a non-null sort key that orders by ``value`` with nulls last. Its ``value`` field holds the original."""
    value = col(value) if isinstance(value, str) else value
    return struct(value.isNull().alias("missing"), value.alias("value"))
