"""Strict parsing of CSV lines and of typed values from strings.

Spark's casts are lenient (``1d`` is a double, ``2024`` a date) and ``from_csv`` repairs malformed
quoting. A load must detect such input, so the format is validated before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Accepted string format for each data type.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r" \d\d:\d\d:\d\d",
    LongType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
}

# Matches a comma and the next field, quoted (group 1) or unquoted (group 2). The quantifiers are
# possessive so that matching neither backtracks nor recurses on long fields.
_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"|([^",]*+))'


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def strip_url_queries(text: Column) -> Column:
    """Remove URL query strings from the text, since they contain signatures and tokens."""
    return F.regexp_replace(text, r'\?[^ "]*', "")


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is not valid for that type."""
    if data_type == StringType():
        return text
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    return F.when(
        is_valid & is_finite(value) if data_type == DoubleType() else is_valid, value
    )


def split_lines(text: Column) -> Column:
    """Split the text into an array of lines, dropping the LF or CRLF endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, or null if its quoting is malformed."""
    padded = F.concat(F.lit(","), line)
    # Fields never span lines, so a line feed can safely replace the comma as the delimiter.
    delimited = F.substr(
        F.regexp_replace(padded, _CSV_FIELD_PATTERN, "\n$1$2"), F.lit(2)
    )
    unquoted = F.split(F.replace(delimited, F.lit('""'), F.lit('"')), "\n")
    has_valid_quoting = padded.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})++\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, unquoted
    )
