"""Test the physical plan properties that determine whether a query scales to large tables."""

from __future__ import annotations

import re

import pytest

from afterflight.queries import encoding, features, forecasts, spend, stored_models


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "query",
    [
        encoding.label_encode_dimensions,
        features.campaign_lag_features,
        features.feature_table_build,
        forecasts.residual_qq_points,
        spend.budget_allocation,
        spend.wasted_spend_rows,
        stored_models.linear_shapley_waterfall,
        stored_models.stored_ensemble_scoring,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, small_dir, plan_of, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow",
        plan_of(query(spark, small_dir)),
    )


def test_scan_prunes_unused_columns(spark, small_dir, plan_of):
    assert "struct<row_id:bigint,date:timestamp_ntz>" in plan_of(
        features.calendar_features(spark, small_dir)
    )


def test_forecast_join_shuffles_delivery_rows_once(
    spark, small_dir, plan_of, nothing_is_small
):
    assert (
        len(
            re.findall(
                r"\d\) Exchange", plan_of(forecasts.residual_points(spark, small_dir))
            )
        )
        == 3
    )


def test_lookback_features_share_one_window(spark, small_dir, plan_of):
    assert (
        len(
            re.findall(
                r"\d\) Window", plan_of(features.feature_table_build(spark, small_dir))
            )
        )
        == 1
    )
