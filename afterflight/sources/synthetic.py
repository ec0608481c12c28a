"""Synthetic campaign data generator for demos and load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterflight.functions.sql import array, extend, text

# Allowed values for each dimension and the half-open sampling range for each measure.
_DIMENSION_VALUES = {
    "platform": ("Google Ads", "Meta Ads", "DV360", "Snapchat"),
    "campaign": ("Campaign_A", "Campaign_B", "Campaign_C", "Campaign_D"),
    "device": ("Mobile", "Desktop", "Tablet"),
    "placement": ("Search", "Display", "Video", "Social"),
}
_MEASURE_RANGES = {
    "impressions": (1000, 100_000),
    "clicks": (10, 5000),
    "cost": (50, 5000),
    "video_views": (0, 3000),
    "engagements": (5, 1000),
    "reach": (500, 50_000),
}
# Timestamps advance one hour per row and wrap around after 100 years, so they stay valid for any row count.
_HOURS = 100 * 365 * 24


def generate_sample_campaigns(
    spark: SparkSession, n_rows: int = 1000, seed: int = 42
) -> DataFrame:
    """Generate hourly rows starting in 2024, with conversions derived from clicks, engagements, platform and device.

    Random values are hashes of the row id, so the output is deterministic across partitionings and task retries.
    """

    def uniform_expr(salt: str) -> str:
        return f"(shiftrightunsigned(xxhash64({seed}, {text(salt)}, row_id), 11) / {2**53}D)"

    columns = {
        "date": f"timestampadd(HOUR, row_id % {_HOURS}, TIMESTAMP_NTZ '2024-01-01')"
    }
    for name, values in _DIMENSION_VALUES.items():
        columns[name] = (
            f"{array(map(text, values))}[int({uniform_expr(name)} * {len(values)})]"
        )
    for name, (low, high) in _MEASURE_RANGES.items():
        sample_expr = f"{low} + {uniform_expr(name)} * {high - low}"
        columns[name] = sample_expr if name == "cost" else f"floor({sample_expr})"
    df = extend(spark.range(n_rows).toDF("row_id"), columns)

    noise = f"5 * sqrt(-2 * ln(1 - {uniform_expr('noise')})) * cos(2 * pi() * {uniform_expr('phase')})"
    effects = "IF(platform = 'Google Ads', 10, 0) + IF(device = 'Desktop', 5, 0)"
    df = extend(
        df,
        {
            "conversions": f"greatest(0.05D * clicks + 0.1D * engagements + {effects} + {noise}, 0D)"
        },
    )
    return extend(
        df, {"revenue": f"conversions * (20 + 80 * {uniform_expr('revenue')})"}
    )
