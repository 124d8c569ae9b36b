"""Column-level building blocks shared by the operators."""

from faultcast.functions.columns import (
    days_since_last,
    days_to_next,
    entity_id,
    iso_weekday,
    log1p_or_null,
    month_cosine,
    nan_to_null,
    parse_day,
    period_of,
    position_between,
    serial_int,
)

__all__ = [
    "days_since_last",
    "days_to_next",
    "entity_id",
    "iso_weekday",
    "log1p_or_null",
    "month_cosine",
    "nan_to_null",
    "parse_day",
    "period_of",
    "position_between",
    "serial_int",
]
