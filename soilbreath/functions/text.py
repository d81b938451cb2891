"""Expressions for splitting delimited lines and parsing numeric fields."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Possessive quantifiers prevent backtracking, keeping match time linear in the field length.
_PADDING = r"\p{IsWhite_Space}*+"
_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_SIGN_OF_NAN = r"(?:[+-](?=nan))?"
_NUMBER = (
    rf"(?i)^{_PADDING}{_SIGN_OF_NAN}([+-]?(?:{_DECIMAL}|infinity|inf)|nan){_PADDING}\z"
)
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_column_name(name: Column) -> Column:
    """Remove spaces from a column name and lowercase its ASCII letters."""
    return F.translate(name, string.ascii_uppercase + " ", string.ascii_lowercase)


def parse_number(cell: Column) -> Column:
    """Parse an optionally padded ASCII decimal, NaN or infinity as a double, or return null.

    A plain cast would also accept Java literals such as `1d` and `0x1p3`, so it is used as a fast
    path only when those are ruled out. This avoids the much slower regex for nearly all values.
    """
    text = F.trim(cell)
    is_safe_to_cast = (
        F.ascii(text).between(ord("+"), ord("9"))
        & F.ascii(F.substring(text, -1, 1)).between(ord("0"), ord("9"))
        & ~(text.contains("x") | text.contains("X"))
    )
    number = F.when(is_safe_to_cast, text).when(
        cell.rlike(_NUMBER), F.regexp_extract(cell, _NUMBER, 1)
    )
    return number.try_cast("double")


def parse_integer(cell: Column) -> Column:
    """Parse digits with an optional sign as a long, or return null for any other input."""
    return F.when(cell.rlike(r"^[+-]?\d++\z"), cell.try_cast("long"))


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line into fields. Double-quoted fields may contain separators and doubled quotes.

    Unlike with `from_csv`, the separator is a column, so one query plan handles every log format.
    """
    escaped_separator = F.concat(F.lit("\\"), separator)
    field_pattern = F.replace(
        F.lit(rf"@({_QUOTED}(?=@|\z)|[^@]*+)"), F.lit("@"), escaped_separator
    )
    raw_fields = F.regexp_extract_all(F.concat(separator, line), field_pattern, 1)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, escaped_separator)
    )


def first_field(line: Column, separator: Column) -> Column:
    """Return the first element of `split_fields` without splitting the rest of the line."""
    quoted = F.regexp_extract(line, f"^{_QUOTED}", 0)
    is_quoted = line.startswith('"') & F.concat(line, separator).startswith(
        F.concat(quoted, separator)
    )
    return F.when(is_quoted, _unescape_quoted_field(quoted)).otherwise(
        F.call_function("substring_index", line, separator, F.lit(1))
    )


def _unquote(field: Column) -> Column:
    return F.when(
        field.rlike(rf"^{_QUOTED}\z"), _unescape_quoted_field(field)
    ).otherwise(field)


def _unescape_quoted_field(field: Column) -> Column:
    return F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
