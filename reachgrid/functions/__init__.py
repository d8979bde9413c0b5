"""Column expressions shared by the operators: dates, times, weekdays, names."""

from reachgrid.functions.calendar import (
    WEEK_DAYS,
    activity_minute,
    day28_date,
    parse_visit_date,
    week_day_name,
    weekday_index,
    weekday_table,
)
from reachgrid.functions.names import normalize_name

__all__ = [
    "WEEK_DAYS",
    "activity_minute",
    "day28_date",
    "parse_visit_date",
    "week_day_name",
    "weekday_index",
    "weekday_table",
    "normalize_name",
]
