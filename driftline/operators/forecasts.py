"""Compute the EMA crossover, breakout and Bollinger trend signals, and their blend, for every series in a panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.functions import signals
from driftline.operators.indicators import (
    BOLLINGER_LOOKBACK,
    BOLLINGER_WIDTH,
    BREAKOUT_LOOKBACK,
    FAST_SPAN,
    SLOW_SPAN,
    with_bollinger_bands,
    with_rolling_extrema,
)
from driftline.operators.rolling import RollingStat, with_rolling
from driftline.operators.segments import SegmentedFrame
from driftline.operators.series import BY_SYMBOL, SeriesSpec
from driftline.operators.smoothing import with_emas, with_segmented_emas

# Maps each signal name to its output column in ``with_blend``.
BASE_SIGNALS = {
    "ema": "ema_forecast",
    "breakout": "breakout_forecast",
    "bollinger": "bollinger_forecast",
}
ALL_SIGNALS = {**BASE_SIGNALS, "combined": "forecast"}


def with_crossover(
    panel: DataFrame,
    fast_span: int = FAST_SPAN,
    slow_span: int = SLOW_SPAN,
    *,
    look_ahead: bool,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add the moving-average crossover: ``ema_fast``, ``ema_slow`` and their difference ``raw``.

    ``scaled`` is ``10 * raw / mean_abs_raw``, and ``forecast`` is ``scaled`` after capping. With ``look_ahead``
    the mean covers the full history, which is suitable for research; otherwise it uses an expanding window.
    """
    raw = F.col("ema_fast") - F.col("ema_slow")
    mean_abs_raw = F.avg(F.abs(raw)).over(series.whole if look_ahead else series.so_far)
    # Spark loses partitioning information after a Python UDF, so the window functions need another shuffle.
    smoothed = series.distribute(
        with_emas(panel, {"ema_fast": fast_span, "ema_slow": slow_span}, series)
    )
    return _with_scaled_forecast(
        smoothed.withColumns({"raw": raw, "mean_abs_raw": mean_abs_raw})
    )


def with_segmented_crossover(
    closes: SegmentedFrame, fast_span: int = FAST_SPAN, slow_span: int = SLOW_SPAN
) -> SegmentedFrame:
    """Add the ``with_crossover`` columns, without look-ahead, to gap-free series of any length."""
    raw = F.col("ema_fast") - F.col("ema_slow")
    raw_cols = {"raw": raw, "mean_abs_raw": F.try_divide("_abs_sum", "_raw_count")}
    return (
        with_segmented_emas(closes, {"ema_fast": fast_span, "ema_slow": slow_span})
        # Store the long series because the running totals read them twice.
        .map(lambda df: df, on_long=stored)
        .with_running(_abs_sum=("sum", F.abs(raw)), _raw_count=("count", raw))
        .map(
            lambda df: _with_scaled_forecast(
                df.withColumns(raw_cols).drop("_abs_sum", "_raw_count")
            )
        )
    )


def with_crossovers(
    panel: DataFrame,
    spans: Mapping[str, tuple[int, int]],
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add a capped crossover forecast, scaled with look-ahead, for each named pair of spans."""
    ema_spans = {f"_ema_{span}": span for pair in spans.values() for span in pair}
    raw_cols = {
        name: F.expr(f"_ema_{fast_span} - _ema_{slow_span}")
        for name, (fast_span, slow_span) in spans.items()
    }
    scaled_cols = {
        name: signals.scale_forecast(raw, F.avg(F.abs(raw)).over(series.whole))
        for name, raw in raw_cols.items()
    }
    capped_cols = {name: signals.clip_forecast(F.col(name)) for name in spans}
    smoothed = series.distribute(with_emas(panel, ema_spans, series))
    return smoothed.withColumns(scaled_cols).withColumns(capped_cols).drop(*ema_spans)


def with_breakout(
    panel: DataFrame, lookback: int = BREAKOUT_LOOKBACK, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add the rolling extrema and the close's position between them: ``unit_forecast`` (max 1) and ``forecast`` (max 20)."""
    inputs = F.col("close"), F.col("rolling_low"), F.col("rolling_high")
    forecast_cols = {
        "unit_forecast": signals.breakout_unit(*inputs),
        "forecast": signals.breakout_forecast(*inputs),
    }
    return with_rolling_extrema(panel, lookback, series).withColumns(forecast_cols)


def with_bollinger(
    panel: DataFrame,
    lookback: int = BOLLINGER_LOOKBACK,
    width: float = BOLLINGER_WIDTH,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add Bollinger bands and the close's position relative to them: unbounded ``unit_forecast`` and capped ``forecast``."""
    inputs = F.col("close"), F.col("band_mid"), F.col("band_deviation"), width
    forecast_cols = {
        "unit_forecast": signals.bollinger_unit(*inputs),
        "forecast": signals.bollinger_forecast(*inputs),
    }
    return with_bollinger_bands(panel, lookback, width, series).withColumns(
        forecast_cols
    )


def with_band_forecasts(
    panel: DataFrame,
    breakouts: Mapping[str, int],
    bollingers: Mapping[str, int],
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add breakout and Bollinger momentum forecasts in a single pass, given mappings of column name to lookback."""
    close = F.col("close")
    rolling_stats = {}
    forecast_cols = {}

    def register_stat(kind: str, lookback: int) -> Column:
        rolling_stats[f"_{kind}_{lookback}"] = RollingStat(kind, "close", lookback)
        return F.col(f"_{kind}_{lookback}")

    for name, lookback in breakouts.items():
        forecast_cols[name] = signals.breakout_forecast(
            close, register_stat("min", lookback), register_stat("max", lookback)
        )
    for name, lookback in bollingers.items():
        mean = register_stat("mean", lookback)
        stddev = register_stat("deviation", lookback)
        forecast_cols[name] = signals.bollinger_forecast(
            close, mean, stddev, BOLLINGER_WIDTH
        )
    return (
        with_rolling(panel, rolling_stats, series)
        .withColumns(forecast_cols)
        .drop(*rolling_stats)
    )


def with_blend(panel: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add the three signals without look-ahead, their ``signal_count`` and their mean ``forecast``."""
    crossover = with_crossover(panel, look_ahead=False, series=series)
    ema_forecasts = crossover.select(
        *panel.columns, F.col("forecast").alias("ema_forecast")
    )
    return with_mean_signal(with_blended_bands(ema_forecasts, series))


def with_blended_bands(panel: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add the blend's ``breakout_forecast`` and ``bollinger_forecast``."""
    lookbacks = {"breakout_forecast": BREAKOUT_LOOKBACK}, {
        "bollinger_forecast": BOLLINGER_LOOKBACK
    }
    return with_band_forecasts(panel, *lookbacks, series)


def with_mean_signal(signals_df: DataFrame) -> DataFrame:
    """Add ``signal_count`` and the mean ``forecast``. Null signals are excluded rather than counted as zero."""
    count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in BASE_SIGNALS.values())
    sum_sql = " + ".join(f"coalesce({name}, 0D)" for name in BASE_SIGNALS.values())
    return signals_df.selectExpr(
        "*",
        f"{count_sql} AS signal_count",
        f"try_divide({sum_sql}, {count_sql}) AS forecast",
    )


def stack_forecasts(
    df: DataFrame,
    labels_by_column: Mapping[str, Mapping[str, object]],
    id_cols: Sequence[str],
) -> DataFrame:
    """Unpivot forecast columns into ``forecast`` rows, each tagged with the labels of its source column."""
    structs = (
        F.struct(
            *(F.lit(value).alias(label) for label, value in labels.items()),
            F.col(column).alias("forecast"),
        )
        for column, labels in labels_by_column.items()
    )
    return df.select(*id_cols, F.inline(F.array(*structs)))


def stack_signals(
    blend: DataFrame,
    id_cols: Sequence[str],
    signal_cols: Mapping[str, str] = ALL_SIGNALS,
) -> DataFrame:
    """Unpivot the signals from ``with_blend`` into rows of ``signal_name`` and ``forecast``."""
    return stack_forecasts(
        blend,
        {column: {"signal_name": name} for name, column in signal_cols.items()},
        id_cols,
    )


def _with_scaled_forecast(df: DataFrame) -> DataFrame:
    scaled = signals.scale_forecast(F.col("raw"), F.col("mean_abs_raw"))
    return df.withColumns({"scaled": scaled, "forecast": signals.clip_forecast(scaled)})
