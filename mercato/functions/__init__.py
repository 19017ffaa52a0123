"""Column expressions shared by the model, the reports and the checks."""

from mercato.functions.dates import (
    calendar_columns,
    date_key,
    late_flag,
    parse_timestamp,
    span_days,
)
from mercato.functions.regions import state_region
from mercato.functions.numeric import cast_or_fail

__all__ = [
    "calendar_columns",
    "cast_or_fail",
    "date_key",
    "late_flag",
    "parse_timestamp",
    "span_days",
    "state_region",
]
