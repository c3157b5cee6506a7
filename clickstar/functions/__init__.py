"""Column expressions used by the operators."""

from clickstar.functions.dates import date_parts, day_of_week, lookback
from clickstar.functions.text import all_present, any_null, null_tokens_to_null

__all__ = ["date_parts", "day_of_week", "lookback", "all_present", "any_null", "null_tokens_to_null"]
