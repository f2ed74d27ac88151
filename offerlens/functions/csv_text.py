"""Column expressions for parsing and formatting individual CSV lines.

Spark's CSV reader matches columns by position and silently repairs malformed records. The daily
files vary in column order and malformed records must be reported, so lines are parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    substring,
    when,
)

from offerlens.functions.binding import let
from offerlens.functions.decimals import nan_to_null

# Matches a field and its trailing comma. Possessive quantifiers keep matching linear-time.
FIELD_PATTERN = r'\G([^,"]*+(?:"[^"]*+"[^,"]*+)*+),'


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving quotes and stopping at an unclosed quote."""
    return regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1)


def has_open_quote(line: Column | str) -> Column:
    """Check whether a line contains an odd number of double quotes."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def quote(text: Column) -> Column:
    """Quote text if it contains a comma, quote or line break. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(when(text.rlike(r'[,"\r\n]'), quoted), text, lit(""))


def read_field(field: Column, sql_type: str) -> Column:
    """Parse a field as ``sql_type``, returning null if it is empty, non-finite or invalid."""
    text = unquote(field)
    if sql_type == "string":
        return let(text, lambda value: when(value != "", value))
    # A cast alone would also accept Java number formats such as 5d, Infinity and 0x1p3.
    has_numeric_suffix = substring(rtrim(text), -1, 1).between(".", "9")
    is_hexadecimal = field.contains("x") | field.contains("X")
    number = when(has_numeric_suffix & ~is_hexadecimal, text.try_cast(sql_type))
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN.
    return nan_to_null(number % float("inf")) if sql_type == "double" else number
