"""Parsers for the headerless, ``::``-delimited text format. Malformed fields become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    length,
    lit,
    split,
    substr,
    substring_index,
    trim,
    when,
)

DELIMITER = "::"

# Valid format of each field type, after trimming spaces.
ID_PATTERN = "[0-9]{1,18}"
RATING_PATTERN = r"[0-9]{1,9}(\.[0-9]+)?"
EPOCH_SECONDS_PATTERN = "[0-9]{1,10}"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse a user or item id."""
    return _cast_if_matches(text, ID_PATTERN, "bigint")


def parse_rating(text: Column) -> Column:
    """Parse a rating without validating it against the rating scale."""
    return _cast_if_matches(text, RATING_PATTERN, "double")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse Unix epoch seconds into a UTC ``TIMESTAMP_NTZ``, independent of the session time zone."""
    seconds = _cast_if_matches(text, EPOCH_SECONDS_PATTERN, "bigint")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * expr(
        "INTERVAL 1 SECOND"
    )


def is_rating_line(text: Column) -> Column:
    """Check that a line has exactly four fields and that its ids and rating are well formed."""
    prefix_pattern = "".join(
        f" *{pattern} *{DELIMITER}"
        for pattern in (ID_PATTERN, ID_PATTERN, RATING_PATTERN)
    )
    return text.rlike(rf"(?s)\A{prefix_pattern}(?!.*{DELIMITER})")


def is_movie_line(text: Column) -> Column:
    """Check that a line's first field is a well-formed id."""
    return text.rlike(rf"\A *{ID_PATTERN} *({DELIMITER}|\z)")


def parse_validated_rating_line(text: Column) -> list[Column]:
    """Parse the four fields of a line that passed :func:`is_rating_line`. Much cheaper than splitting the line."""

    def field(position: int) -> Column:
        return substring_index(
            substring_index(text, DELIMITER, position), DELIMITER, -1
        )

    timestamp_field = substr(
        text, length(substring_index(text, DELIMITER, 3)) + len(DELIMITER) + 1
    )
    user_id = field(1).try_cast("bigint")
    item_id = field(2).try_cast("bigint")
    rating = field(3).try_cast("double")
    return [user_id, item_id, rating, parse_epoch_seconds(timestamp_field)]


def split_fixed(text: Column, num_fields: int) -> list[Column]:
    """Split into exactly ``num_fields`` fields. Missing fields are empty; extra delimiters stay in the last field."""
    fields = split(text, DELIMITER, num_fields)
    return [coalesce(get(fields, position), lit("")) for position in range(num_fields)]
