"""Strict field parsing for a single CSV line.

Spark's CSV reader tolerates malformed input that should be quarantined: it pads short lines, and its casts
accept values such as ``2023-1-5`` or ``1e3``. These expressions accept only the documented formats.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

# Strings that are treated as null.
MISSING_VALUES = ("", "NA", "NaN")

# A quoted or unquoted field and its trailing comma. Possessive quantifiers avoid backtracking on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Zero or more complete fields followed by a field with an unclosed quote.
UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:"(?:[^"]++|"")*+"[^,]*+,|(?!")[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from a file header."""
    return col("`" + name.replace("`", "``") + "`")


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    content = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_VALUES), text)


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` as a date, or return null for any other text."""
    return when(
        text.rlike(_DATE_PATTERN), substring_index(text, " ", 1).try_cast("date")
    )


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number as a double, or return null for any other text."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
