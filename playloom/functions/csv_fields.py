"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader silently repairs stray and unclosed quotes, so malformed lines yield
incorrect titles. These expressions detect such lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playloom.functions.log import LOG_COLUMNS

# Possessive quantifiers never backtrack, so matching takes linear time and constant stack on any line.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_USER_ID_PATTERN = "[0-9]{1,18}+"
_NUMBER_PATTERN = "-?[0-9]++(?:[.][0-9]++)?"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = _full_match(
        line, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, raw_fields
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_number(text: Column) -> Column:
    """Check whether the whole text is a plain decimal number, without padding or an exponent."""
    return _full_match(text, _NUMBER_PATTERN)


def is_valid_line(line: Column) -> Column:
    """Check whether a line can be loaded. One regex match is much cheaper than splitting it to diagnose errors."""
    user_id, value = (
        f'(?:{pattern})?|"(?:{pattern})?"'
        for pattern in (_USER_ID_PATTERN, _NUMBER_PATTERN)
    )
    return _full_match(
        line,
        ",".join(
            f"(?:{field})" for field in (user_id, _FIELD_PATTERN, _FIELD_PATTERN, value)
        ),
    )


def malformed_reason(
    line: Column, fields: Column, user_id: Column, value: Column
) -> Column:
    """Return the reason code of the first check that the line fails, or null for a valid line."""
    return (
        F.when(line == "", "empty_line")
        .when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != len(LOG_COLUMNS), "field_count")
        .when(~_full_match(user_id, _USER_ID_PATTERN), "bad_user_id")
        .when(~is_number(value), "bad_value")
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
