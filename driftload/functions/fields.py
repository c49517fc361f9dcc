"""Parse CSV lines into typed values.

Spark's CSV reader applies one schema to every file in a read and cannot distinguish empty fields
from missing ones. Splitting lines with column expressions lets a single scan handle files with
different headers, and lets audits report exactly why a line is malformed.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from driftload.functions.dates import parse_iso_date

# Matches one field fragment in a line prefixed with a comma. The quantifiers are possessive, so a
# line of any length is matched in one pass without recursion.
FIELD_FRAGMENT_PATTERN = r"""(?x)
    (?: (?: ," | (") ) ([^"]*+) "?+   # after an opening or a doubled quote, up to the next quote
      | ,                             # or the start of a field without quotes
    )
    ( (?!") [^,]*+ )?+                # then plain text up to the next comma
"""
INTEGER = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
BYTE_ORDER_MARK = "\ufeff"


def is_record(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and control characters."""
    # Fast path: the first character is almost always enough to skip the regex.
    return (line >= "!") | line.rlike(r"[^\x00-\x20]")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that non-ASCII letters never map to ASCII ones."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. Empty fields become empty strings.

    Inside quotes, `""` is an escaped quote; an unclosed quote extends to the end of the line.
    In lines with quotes, a newline (which cannot otherwise occur) is inserted before each fragment.
    Only a fragment that follows an escaped quote then starts with a quote, and it is merged back
    into the previous fragment.
    """
    fragments = F.regexp_replace(
        F.concat(F.lit(","), line), FIELD_FRAGMENT_PATTERN, "\n$1$2$3"
    )
    fields = F.substr(F.replace(fragments, F.lit('\n"'), F.lit('"')), F.lit(2))
    return F.when(line.contains('"'), F.split(fields, "\n")).otherwise(
        F.split(line, ",")
    )


def join_fields(fields: Sequence[Column]) -> Column:
    """Join fields into a CSV line (the inverse of `split_fields`). Nulls become empty strings."""

    def escape_field(text: Column) -> Column:
        text = F.coalesce(text, F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        # Always quote a single field, or an empty value would be skipped as a blank line.
        return (
            F.when(text.rlike('[",]'), quoted).otherwise(text)
            if len(fields) > 1
            else quoted
        )

    return F.concat_ws(",", *map(escape_field, fields))


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if it is empty or invalid.

    Stricter than a cast, which would accept ` 7` as an integer and `2024` as a date.
    """
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, DateType):
        return parse_iso_date(text)
    value = text.try_cast(data_type.simpleString())
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER), value)
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(DECIMAL_PATTERN), value)
    return value


def is_unparsable(text: Column, data_type: DataType) -> Column:
    """Check whether a field is non-empty but cannot be parsed as `data_type`. Never null."""
    if isinstance(data_type, StringType):
        return F.lit(False)
    return (text != "").eqNullSafe(True) & parse_text(text, data_type).isNull()


def header_names(header: Column) -> Column:
    """Parse a header into trimmed, lowercase column names.

    Empty names become null, and a null header yields an empty array.
    """
    fields = split_fields(F.regexp_replace(header, rf"\A{BYTE_ORDER_MARK}", ""))
    names = F.transform(
        fields, lambda name: F.nullif(ascii_lower(F.trim(name)), F.lit(""))
    )
    return F.coalesce(names, F.array())
