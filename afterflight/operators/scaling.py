"""Standardise numeric columns to zero mean and unit variance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from afterflight.functions.sql import extend, number, quoted, has_multiple_values
from afterflight.sources.folders import read_json, write_json


class ColumnScale(NamedTuple):
    """A column's mean and population standard deviation, which is exactly 0 for a constant column."""

    mean: float | None
    deviation: float


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the fitted mean and standard deviation of each column."""

    scales: dict[str, ColumnScale]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their standardised values. Nulls are preserved; constant columns are only centred."""
        return extend(
            df,
            {
                name: f"(double({quoted(name)}) - {number(mean)}) / {number(stddev or 1)}"
                for name, (mean, stddev) in self.scales.items()
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted statistics as JSON so they can be applied to new data."""
        write_json(
            spark,
            f"{path}/scaler.json",
            {name: scale._asdict() for name, scale in self.scales.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a saved scaler."""
        return cls(
            {
                name: ColumnScale(**scale)
                for name, scale in read_json(spark, f"{path}/scaler.json").items()
            }
        )


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Compute the mean and standard deviation of all columns in a single scan, ignoring nulls."""
    column_exprs = [f"double({quoted(name)})" for name in columns]
    agg_exprs = [
        f"IF({has_multiple_values(expr)}, array(avg({expr}), stddev_pop({expr})), array(min({expr}), 0D))"
        for expr in column_exprs
    ]
    stats = df.selectExpr(*agg_exprs).first() if columns else ()
    return Scaler({name: ColumnScale(*scale) for name, scale in zip(columns, stats)})
