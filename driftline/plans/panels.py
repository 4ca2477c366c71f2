"""Jobs that parse the stored string-valued bars into numeric panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.functions.numbers import quote_volume, range_position, parse_double
from driftline.functions.times import epoch_to_timestamp
from driftline.operators import panel
from driftline.plans.inputs import load_daily_panel, load_universe
from driftline.schemas import BAR_VALUES
from driftline.sources.store import Store, read_table

DEFAULT_SYMBOL = "VOQULUSDT"


def bar_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored bar's open time in epoch milliseconds and as the whole-second timestamp used in research."""
    opened_at = epoch_to_timestamp(F.col("opentime")).alias("opened_at")
    return read_table(spark, data_dir, "bars").select("coin_id", "opentime", opened_at)


def numeric_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars with their OHLCV values parsed as doubles; unparseable values become null."""
    return read_table(spark, data_dir, "bars").withColumns(
        {name: parse_double(name) for name in BAR_VALUES}
    )


def bar_quote_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored bar's traded value, denominated in its quote asset."""
    quote_volume_col = quote_volume(F.col("closeprice"), F.col("volume")).alias(
        "quote_volume"
    )
    return numeric_bars(spark, data_dir).select("coin_id", "opentime", quote_volume_col)


def close_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position of each bar's close within its range, from 0 (low) to 1 (high); null if the bar is flat."""
    position_col = range_position(
        F.col("closeprice"), F.col("lowprice"), F.col("highprice")
    ).alias("range_position")
    return numeric_bars(spark, data_dir).select("coin_id", "opentime", position_col)


def bars_by_time(
    spark: SparkSession, data_dir: str, newest_first: bool = False
) -> DataFrame:
    """Return the stored bars of all instruments, joined to their symbols and sorted by time."""
    symbol_bars = panel.join_symbols(
        read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "instruments")
    )
    return panel.order_by_time(
        symbol_bars.select("symbol", "opentime", *BAR_VALUES), newest_first
    )


def load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily closes of all USDT futures as a long-format panel, oldest first."""
    return panel.close_panel(*load_universe(spark, data_dir)).orderBy(
        "opentime", "symbol"
    )


def load_closes_min_history(
    spark: SparkSession, data_dir: str, min_rows: int = panel.MIN_HISTORY_ROWS
) -> DataFrame:
    """Load the research universe's close panel: USDT futures with enough stored rows (a year's worth by default)."""
    return panel.close_panel(*load_universe(spark, data_dir, min_rows))


def load_close_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the close, volume and quote volume of every stored USDT futures bar, newest first."""
    return panel.order_by_time(
        panel.traded_values(*load_universe(spark, data_dir)), newest_first=True
    )


def align_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad every USDT future's closes to the common calendar, producing the input series for daily research."""
    closes, calendar = load_daily_panel(spark, data_dir)
    return calendar.align(closes)


def select_series(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return one symbol's closes, aligned to the common calendar."""
    closes, calendar = load_daily_panel(spark, data_dir, symbols=[symbol])
    return calendar.align(closes).drop("has_bar")


def pivot_closes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Pivot closes to wide format and publish them as ``close_matrix``, with the symbols in ``close_matrix_header``."""
    store = Store(spark, store_dir)
    header, matrix = panel.build_close_matrix(
        stored(panel.close_panel(*load_universe(spark, data_dir)))
    )
    store.publish("close_matrix_header", header.orderBy("position"))
    return store.publish("close_matrix", matrix.orderBy("opentime"))
