"""Standard paid-media ratio metrics."""

from __future__ import annotations

from collections.abc import Iterable

# Name: (numerator, denominator, scale). The denominator is incremented by 1, so a row with zero clicks gets a value.
MEDIA_RATIOS = {
    "cpc": ("cost", "clicks", 1),
    "cpm": ("cost", "impressions", 1000),
    "ctr": ("clicks", "impressions", 100),
    "cvr": ("conversions", "clicks", 100),
    "cpa": ("cost", "conversions", 1),
    "roas": ("revenue", "cost", 1),
    "video_completion_rate": ("video_views", "impressions", 100),
    "engagement_rate": ("engagements", "impressions", 100),
    "frequency": ("impressions", "reach", 1),
}


def media_ratio_expr(name: str) -> str:
    """Return the expression for a ratio. It is null if an input is null or the denominator plus one is zero."""
    numerator, denominator, scale = MEDIA_RATIOS[name]
    ratio = f"try_divide(double({numerator}), double({denominator}) + 1)"
    return ratio if scale == 1 else f"({ratio} * {scale})"


def media_ratio_exprs(columns: Iterable[str]) -> dict[str, str]:
    """Return expressions for all ratios whose numerator and denominator are both in ``columns``."""
    available_columns = set(columns)
    return {
        name: media_ratio_expr(name)
        for name, (numerator, denominator, _) in MEDIA_RATIOS.items()
        if numerator in available_columns and denominator in available_columns
    }


def percent_error(actual: str, prediction: str) -> str:
    """Return the absolute error as a percentage of ``actual + 1``."""
    return f"try_divide(100 * abs({actual} - {prediction}), {actual} + 1)"
