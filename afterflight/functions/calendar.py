"""Calendar and seasonal features of a date."""

from __future__ import annotations

import math
from collections.abc import Callable

from afterflight.functions.sql import array, number


def is_weekend(date: str) -> str:
    """Return 1 for Saturdays and Sundays, and 0 for other days or a null date."""
    return f"IF(weekday({date}) >= 5, 1, 0)"


def week_start(date: str) -> str:
    """Return the Monday on or before the date."""
    return f"date_sub(date({date}), weekday({date}))"


def _cyclic_encoding(
    trig_func: Callable[[float], float], index: str, period: int
) -> str:
    """Encode a cyclic value with a lookup array, which is cheaper than per-row trigonometry and gives exact zeros."""
    lookup_values = (
        round(trig_func(math.tau * i / period), 14) + 0.0 for i in range(period + 1)
    )
    return f"get({array(map(number, lookup_values))}, {index})"


def calendar_feature_exprs(date: str) -> dict[str, str]:
    """Return expressions for the ten calendar features. Weekdays start at Monday = 0 and weeks follow ISO 8601."""
    weekday = f"weekday({date})"
    month = f"month({date})"
    return {
        "day_of_week": weekday,
        "is_weekend": is_weekend(date),
        "month": month,
        "quarter": f"quarter({date})",
        "week_of_year": f"weekofyear({date})",
        "day_of_month": f"dayofmonth({date})",
        "month_sin": _cyclic_encoding(math.sin, month, 12),
        "month_cos": _cyclic_encoding(math.cos, month, 12),
        "day_sin": _cyclic_encoding(math.sin, weekday, 7),
        "day_cos": _cyclic_encoding(math.cos, weekday, 7),
    }
