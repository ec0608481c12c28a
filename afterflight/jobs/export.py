"""Export campaign data as CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from afterflight.sources.database import Catalog, Store, load_campaign_data
from afterflight.sources.files import read_files, replace_files


def export_period(
    spark: SparkSession,
    destination: str,
    store: Store = Catalog(),
    table: str | None = None,
    query: str | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Export a date range of a table, or a query result, to a folder of CSV files with headers, and read it back.

    A previous export is replaced only after the new one is fully written; see ``replace_files``.
    """
    campaign_df = load_campaign_data(spark, store, table, query, start, end)
    replace_files(campaign_df, destination, "csv")
    return read_files(spark, [destination], "csv", campaign_df.schema)
