"""Liquidity ranking of markets by quote volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.execution import materialize
from driftline.operators.panel import MIN_HISTORY_ROWS
from driftline.operators.quantiles import compute_quantile_edges, with_quartile
from driftline.operators.segments import split
from driftline.operators.series import BY_SYMBOL


def average_quote_volume(
    quote_volumes: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return ``bar_count`` and ``avg_quote_volume`` per key, using only rows with a non-null ``quote_volume``."""
    averages = quote_volumes.groupBy(*keys).agg(
        F.count("quote_volume").alias("bar_count"),
        F.avg("quote_volume").alias("avg_quote_volume"),
    )
    return averages.filter("bar_count > 0")


def liquidity_quartiles(
    quote_volumes: DataFrame, among: Sequence[str] = ()
) -> DataFrame:
    """Assign each symbol a quartile from ``Q1`` (least liquid) to ``Q4``, grouped by the ``among`` columns."""
    return with_quartile(
        average_quote_volume(quote_volumes, ["symbol", *among]),
        "avg_quote_volume",
        among,
    )


def point_in_time_universe(
    panel: DataFrame, min_rows: int = MIN_HISTORY_ROWS
) -> DataFrame:
    """Return the symbols with at least ``min_rows`` rows and their liquidity quartile, as of each ``trading_panel`` time."""
    running_totals = split(panel.drop("close"), BY_SYMBOL).with_running(
        history_rows=("sum", F.col("row_count")),
        valued_rows=("sum", F.col("valued_count")),
        total_value=("sum", F.col("traded_value")),
    )
    members = running_totals.rows.filter(
        f"history_rows >= {min_rows} AND valued_rows > 0"
    ).selectExpr(
        "symbol",
        "opentime",
        "history_rows",
        "total_value / valued_rows AS avg_quote_volume",
    )
    return with_quartile(members, "avg_quote_volume", ["opentime"])


def sharpe_by_tier(tiers: DataFrame, sharpe_ratios: DataFrame) -> DataFrame:
    """Return the symbol count and the count, mean and exact median of non-null ``sharpe`` values per ``quartile``."""
    tier_sharpes = materialize(
        tiers.join(sharpe_ratios, "symbol", "left").select("quartile", "sharpe")
    )
    medians = compute_quantile_edges(
        tier_sharpes, "sharpe", ["quartile"], 2
    ).selectExpr("quartile", "edges[1] AS median_sharpe")
    summary = tier_sharpes.groupBy("quartile").agg(
        F.count("*").alias("symbol_count"),
        F.count("sharpe").alias("rated_count"),
        F.avg("sharpe").alias("mean_sharpe"),
    )
    return summary.join(medians, "quartile", "left")
