"""Helpers for parsing CSV lines and measuring string lengths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    transform,
    when,
)

from millwright.functions.columns import ColumnOrName, as_column

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: ColumnOrName) -> Column:
    """Split an RFC 4180 line into a variable-length array of unquoted fields.

    ``from_csv`` needs the field count in advance and masks lines with too few or too many fields.
    """
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def fill_unnamed_headers(header: ColumnOrName) -> Column:
    """Replace each empty header field with 'Unnamed: N', where N is its zero-based index."""
    return transform(
        header,
        lambda name, index: when(
            name == "", format_string("Unnamed: %d", index)
        ).otherwise(name),
    )


def stored_width(text: ColumnOrName) -> Column:
    """Return the length that counts toward a declared column width: code points, excluding trailing spaces."""
    return length(rtrim(text))
