"""Test the physical plan properties that jobs rely on to run at scale."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from driftline.operators.joins import join_dimension
from driftline.plans import (
    band_studies,
    crossover_studies,
    forecasts,
    panels,
    responses,
    spot_studies,
)
from driftline.session import SEGMENT_ROWS_SETTING, session_settings
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def capture_executed_plans(job, spark, data_dir: str) -> list[str]:
    """Return the physical plan of every DataFrame that a job writes, measures, checkpoints or returns."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    with (
        session_settings(spark, {"spark.sql.maxMetadataStringLength": "500"}),
        mock.patch.object(
            df_class,
            "write",
            property(
                lambda df: plans.append(get_physical_plan(df)) or original_write(df)
            ),
        ),
        mock.patch.object(
            df_class,
            "checkpoint",
            lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
        ),
    ):
        plans.append(get_physical_plan(job(spark, data_dir)))
    return plans


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (forecasts.breakout, 1),
        (crossover_studies.ema_study, 1),
        (band_studies.lookback_sweep, 2),
    ],
)
def test_bars_are_scanned_once_plus_once_for_min_history_filter(
    spark, sample_dir, job, scans
):
    assert (
        "".join(capture_executed_plans(job, spark, sample_dir)).count("/bars.parquet")
        == scans
    )


def test_spot_bars_are_scanned_once_even_when_series_are_segmented(
    spark, awkward_dir, short_segments
):
    plans = "".join(
        capture_executed_plans(spot_studies.spot_decile_returns, spark, awkward_dir)
    )
    # Short series need one EMA pass; long series need one for each segment's initial state and one for the rows.
    assert (plans.count("/spot_bars.parquet"), plans.count("MapInArrow smooth")) == (
        1,
        3,
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(panels.load_closes(spark, sample_dir))
    assert (
        "ReadSchema: struct<coin_id:bigint,opentime:bigint,closeprice:string>" in plan
    )
    assert "StringEndsWith(symbol,USDT)" in plan


@pytest.mark.parametrize(
    "job",
    [
        forecasts.breakout,
        band_studies.lookback_sweep,
        band_studies.qq_pairs,
        spot_studies.spot_breakout_summary,
    ],
)
def test_research_jobs_shuffle_once_to_deduplicate_and_once_by_series(
    spark, sample_dir, job
):
    plans = capture_executed_plans(job, spark, sample_dir)
    assert [count_shuffles(plan) for plan in plans if "closeprice" in plan] + [
        count_shuffles(plans[-1])
    ] == [1, 1]
    assert "Python" not in "".join(plans)


def test_moving_averages_add_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(forecasts.combined_forecast(spark, sample_dir))
    assert (count_shuffles(plan), plan.count("MapInArrow")) == (2, 1)


def test_pages_are_decoded_without_python_or_a_shuffle(spark, sample_dir):
    plan = get_physical_plan(responses.drop_page_tail(spark, sample_dir))
    # The first parse runs on every body; the other two are fallbacks that run only on the bodies it rejects.
    assert (count_shuffles(plan), plan.count("parseJson"), plan.count("Python")) == (
        0,
        3,
        0,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts = spark.range(0, 3000, 1, 16).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 50, 1)) AS k", "id % 2 AS fact"
    )
    dimension = spark.range(60).selectExpr("id % 40 AS k", "id AS detail")
    with session_settings(
        spark,
        {SEGMENT_ROWS_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_same_rows(
            join_dimension(facts, dimension, ["k"], how),
            facts.join(dimension, "k", how),
        )


@pytest.mark.parametrize(
    ("partitions", "time"),
    [(1, "id"), (64, "0L")],
    ids=["distinct rows of one file", "copies in many files"],
)
def test_large_dimension_is_not_broadcast_and_skewed_key_is_salted(
    spark, partitions, time
):
    facts = spark.range(0, 6400, 1, partitions).selectExpr(
        "id * 0 AS k", f"{time} AS opentime"
    )
    dimension = spark.range(5000).selectExpr("id AS k")
    settings = {
        SEGMENT_ROWS_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "1000",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_dimension(facts, dimension, ["k"])
        partition_counts = collect_rows(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    assert len(partition_counts) == 8
    assert max(count for _, count in partition_counts) <= 6400 / 4
    assert sum(count for _, count in partition_counts) == 6400
