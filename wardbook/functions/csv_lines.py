"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs stray quotes and applies one header to all files, so it can
neither detect malformed lines nor handle sources with different column orders.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'
_VALID_LINE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_FIELD_PATTERN}"|{_UNQUOTED_FIELD_PATTERN}),)++\z'
)
_FIELD_CONTENT_PATTERN = (
    rf'"?+((?<="){_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?,'
)


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into raw fields for `unescape_field`. Return null if a quote is misplaced."""
    terminated = F.concat(line, F.lit(","))
    return F.when(
        terminated.rlike(_VALID_LINE_PATTERN),
        F.regexp_extract_all(terminated, F.lit(_FIELD_CONTENT_PATTERN)),
    )


def unescape_field(field: ColumnOrName) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def strip_byte_order_mark(line: ColumnOrName) -> Column:
    line = as_column(line)
    return F.when(line.startswith("\N{BOM}"), F.substr(line, F.lit(2))).otherwise(line)
