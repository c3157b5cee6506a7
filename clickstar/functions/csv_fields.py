"""Parsing one CSV text line into fields with Spark's own CSV parser.

Export files arrive as text lines.  ``from_csv`` splits a line at commas outside
double quotes, removes enclosing quotes and turns a doubled quote into one, and
flags a line whose field count differs from the schema.  A quoted empty field
is read as a marker character so it stays distinguishable from an unquoted
empty field, which reads as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a quoted empty field ("") reads as.
QUOTED_EMPTY = "\u0001"
# A null marker no real field holds, so no text is mistaken for NULL.
_NO_NULL_TEXT = "\u0000"
BAD_RECORD = "__bad_record"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def parse_fields(line: Column, names: Sequence[str]) -> Column:
    """A struct of the line's fields as text, plus ``__bad_record`` set when the count is wrong."""
    schema = ", ".join(f"`{n}` STRING" for n in names) + f", `{BAD_RECORD}` STRING"
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": BAD_RECORD,
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": _NO_NULL_TEXT,
        "emptyValue": QUOTED_EMPTY,
    }
    return F.from_csv(line, schema, options)
