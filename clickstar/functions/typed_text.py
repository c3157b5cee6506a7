"""Text fields bound to column types by one strict rule, for raw, staged and export files alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.schemas import TEXT_LIMITS

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?( UTC)?$"


def bind_text(text: Column, dtype: T.DataType, name: str) -> tuple[Column, Column]:
    """The value of a text field, and whether the field is absent or valid.

    Numbers may have spaces around them, times a fraction and a `` UTC`` at the end. Other forms that Spark
    could cast, such as ``1.5d``, ``NaN`` or a bare year, are not valid. Text keeps every character and is
    valid up to the column's length limit.
    """
    if isinstance(dtype, T.StringType):
        limit = TEXT_LIMITS.get(name)
        return text, F.lit(True) if limit is None else text.isNull() | (F.length(text) <= limit)
    if isinstance(dtype, T.TimestampNTZType):
        plain, form = text, TIME
        value = F.replace(F.replace(text, F.lit(" UTC"), F.lit("")), F.lit("T"), F.lit(" "))
    else:
        plain, form = F.trim(text), DECIMAL if isinstance(dtype, T.DoubleType) else INTEGER
        value = plain
    value = F.when(plain.rlike(form), value.try_cast(dtype))
    return value, text.isNull() | value.isNotNull()
