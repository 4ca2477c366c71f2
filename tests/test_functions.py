from __future__ import annotations

import itertools
import math
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from driftline.functions import signals
from driftline.functions.numbers import (
    quote_volume,
    range_position,
    simple_return,
    parse_double,
)
from driftline.functions.stats import pearson, pearson_p_value, sharpe_ratio
from driftline.functions.times import epoch_to_date, epoch_to_timestamp, quarter_start
from tests.market import UNPARSEABLE_NUMBERS, EDGE_CASE_NUMBERS
from tests.support import make_df, collect_rows


def evaluate(spark, function, schema: str, *rows) -> list:
    df = make_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [
        value for (value,) in collect_rows(df.select(function(*map(F.col, df.columns))))
    ]


def parse_numbers(spark, *texts) -> list:
    return evaluate(spark, lambda _: parse_double("text"), "text string", *texts)


def test_parse_double_accepts_only_finite_decimal_strings(spark):
    assert parse_numbers(spark, *EDGE_CASE_NUMBERS) == [1.25, 1.25, 0.5, 7, -3, 0]
    assert set(
        parse_numbers(spark, None, ".", "1e", "1\n", "- 1", *UNPARSEABLE_NUMBERS)
    ) == {None}


def test_parse_double_matches_grammar_on_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    texts = [
        "".join(text)
        for length in range(6)
        for text in itertools.product("07.-+E \tdxp", repeat=length)
    ]
    texts += ["-NaN", "+Infinity", "-inf", "1f", "0X1P1", "1_0", "1\0", "1\u00a0"]
    expected = [
        float(text) if grammar.fullmatch(text) and math.isfinite(float(text)) else None
        for text in texts
    ]
    assert parse_numbers(spark, *texts) == expected


def test_simple_return_is_never_infinite(spark):
    returns = evaluate(
        spark,
        simple_return,
        "a double, b double",
        (3, 2),
        (1, 0),
        (1e300, 1e-300),
        (None, 1),
    )
    assert returns == [0.5, None, None, None]


def test_clip_forecast_preserves_nulls(spark):
    assert evaluate(spark, signals.clip_forecast, "x double", None, -25, 3, 25) == [
        None,
        -20,
        3,
        20,
    ]


def test_range_position_is_null_for_zero_width_range(spark):
    assert evaluate(
        spark, range_position, "x double, low double, high double", (3, 2, 6), (5, 5, 5)
    ) == [0.25, None]


def test_quote_volume_preserves_small_values(spark):
    assert evaluate(
        spark, quote_volume, "close double, volume double", (1e-9, 1e-9)
    ) == [pytest.approx(1e-18, abs=0)]


def test_wider_bands_shift_the_bollinger_forecast(spark):
    def forecast_with_wide_bands(*columns):
        return signals.bollinger_forecast(*columns, width=3)

    assert evaluate(
        spark,
        forecast_with_wide_bands,
        "close double, mean double, deviation double",
        (13, 13, 1),
    ) == [5]


def test_timestamps_truncate_toward_zero_and_dates_round_down(spark):
    epoch_millis = (1_704_067_200_999, -1500)
    expected_timestamps = [datetime(2024, 1, 1), datetime(1969, 12, 31, 23, 59, 59)]
    assert (
        evaluate(spark, epoch_to_timestamp, "millis bigint", *epoch_millis)
        == expected_timestamps
    )
    assert evaluate(spark, epoch_to_date, "millis bigint", *epoch_millis) == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]
    quarters = evaluate(
        spark,
        lambda millis: quarter_start(epoch_to_timestamp(millis)),
        "millis bigint",
        *epoch_millis,
    )
    assert quarters == [date(2024, 1, 1), date(1969, 10, 1)]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (2, 3), (3, 2), (4, 4), (None, 9), (9, None)], pytest.approx(0.8)),
        ([(1, 1), (2, 3)], None),
        ([(0.1, 1), (0.1, 3), (0.1, 2), (7, None)], None),
    ],
)
def test_correlation_requires_three_pairs_and_nonzero_variance(spark, pairs, expected):
    assert evaluate(spark, pearson, "x double, y double", *pairs) == [expected]


def test_p_values_match_closed_form_solutions(spark):
    cases = [(0.8, 4), (-1e-9, 4), (0.5, 3), (1, 50), (0, 50), (None, 0), (1e-4, 10**8)]
    expected = [0.2, 1 - 1e-9, 2 / 3, 0, 1, None, math.erfc(1 / math.sqrt(2))]
    actual = evaluate(spark, pearson_p_value, "r double, n bigint", *cases)
    assert actual[:-1] == pytest.approx(expected[:-1], abs=1e-13)
    assert actual[-1] == pytest.approx(expected[-1], abs=1e-7)


def test_sharpe_ratio_is_null_for_constant_returns(spark):
    assert evaluate(spark, sharpe_ratio, "pnl double", *[0.1] * 77) == [None]
    assert evaluate(spark, sharpe_ratio, "pnl double", 1, None, 2, 3) == [
        pytest.approx(38)
    ]
