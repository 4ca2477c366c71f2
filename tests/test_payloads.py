from __future__ import annotations

import json
import random

import pytest

from driftline.operators import chains, histories, listings, payloads
from tests.market import (
    BAD_ELEMENTS,
    day_millis,
    minute_timestamp,
    make_page_body,
    values,
)
from tests.support import assert_same_rows, collect_column, make_df, collect_rows


def history_pages(spark, *bodies):
    return make_df(
        spark,
        [(i, "A", 0, minute_timestamp(0), 200, body) for i, body in enumerate(bodies)],
        "history_pages",
    )


def test_decode_skips_invalid_elements_without_dropping_page(spark):
    pages = history_pages(spark, json.dumps([*BAD_ELEMENTS, [-5, *values("n/a")]]))
    decoded_df = payloads.decode_bars(pages).select(
        "element_index", "opentime", "closeprice"
    )
    assert collect_rows(decoded_df) == [(len(BAD_ELEMENTS), -5, "n/a")]


def test_opentime_must_be_an_int64_literal(spark):
    literals = ["1.0", "1e3", "true", "9223372036854775807", "9223372036854775808"]
    pages = history_pages(
        spark, *(f'[[{time},"1","1","1","1","1"]]' for time in literals)
    )
    assert collect_column(payloads.decode_bars(pages), "opentime") == [2**63 - 1]


def test_entire_body_must_be_valid_json(spark):
    # Synthetic response bodies, deliberately corrupted for this test.
    outcomes = {
        make_page_body([1]) + " \n": "ok",
        make_page_body([1]) + " trailing": "invalid_json",
        make_page_body([1]) + "]": "invalid_json",
        make_page_body([1]) + ",0] x": "invalid_json",
        make_page_body([1]).replace('"', "'"): "invalid_json",
        "[NaN]": "invalid_json",
        "[1,]": "invalid_json",
        " ": "invalid_json",
        "": "no_body",
        "null": "not_array",
        '"[]"': "not_array",
        '{"code":1,"code":2}': "not_array",
        "[ ]": "empty",
        "[null]": "bad_elements",
    }
    assert (
        dict(
            collect_rows(
                payloads.classify_pages(history_pages(spark, *outcomes)).select(
                    "body", "outcome"
                )
            )
        )
        == outcomes
    )


def test_strict_load_error_identifies_invalid_page(spark):
    payloads.require_usable(history_pages(spark, make_page_body([1]), "[]"))
    with pytest.raises(payloads.UnusablePageError, match="Page 1 .* not_array"):
        payloads.require_usable(
            history_pages(spark, make_page_body([1]), '{"code":-1}')
        )


def test_decode_slots_preserves_all_elements(spark):
    slots = payloads.decode_slots(
        history_pages(spark, '[[1, "a\\"b", null, true, [2]], [], "[3]", null]')
    )
    assert collect_column(slots, "slots", "element_index") == [
        ["1", 'a"b', None, "true", "[2]"],
        [],
        None,
        None,
    ]


def test_long_numeric_literals_are_preserved_verbatim(spark):
    numbers = ["1" + "0" * 40, "-" + "7" * 1100, "1e999", "0." + "3" * 50]
    pages = history_pages(spark, f'[[5, "{"9" * 45},", {", ".join(numbers)}]]')
    assert collect_rows(payloads.decode_slots(pages).select("opentime", "slots")) == [
        (5, ["5", "9" * 45 + ",", *numbers])
    ]


def test_huge_numbers_and_deep_nesting_do_not_invalidate_page(spark):
    # Synthetic trailing fields that exceed the parser's limits; the last three are also deliberately malformed.
    outcomes = {
        "9" * 1100: "ok",
        "[" * 1100 + '"]["' + "]" * 1100: "ok",
        '{"a":[[],' * 1300 + "9" * 1100 + "]}" * 1300: "ok",
        "0" + "9" * 1100: "invalid_json",
        "[" * 1100 + "1 2" + "]" * 1100: "invalid_json",
        "[" * 1100 + "]" * 599: "invalid_json",
    }
    pages = history_pages(
        spark, *(f'[[7,"1","1","1","1","1",{field}]]' for field in outcomes)
    )
    assert collect_column(payloads.classify_pages(pages), "outcome", "page_id") == list(
        outcomes.values()
    )
    assert collect_column(payloads.decode_bars(pages), "opentime") == [7, 7, 7]
    assert (
        payloads.decode_bars(
            history_pages(spark, f'[[7,"1","1","1","1",{"9" * 1100}]]')
        ).count()
        == 0
    )


def test_large_page_is_decoded_and_truncated_page_is_rejected(spark):
    body = make_page_body(range(100_000))
    elements = payloads.decode_slots(history_pages(spark, body, body[:-1]))
    assert collect_rows(elements.groupBy("page_id").count()) == [(0, 100_000)]


def test_duplicate_json_key_uses_last_value(spark):
    body = '{"symbols":[{"symbol":"A","status":"HALT","status":"TRADING","contractType":"PERPETUAL"}]}'
    snapshots = make_df(spark, [(1, minute_timestamp(0), 200, body)], "futures_info")
    assert collect_rows(listings.active_perpetuals(snapshots)) == [(1, 0, "A")]


def test_overlapping_pages_are_deduplicated_to_one_bar_per_completed_day(spark):
    pages = history_pages(
        spark,
        make_page_body(range(5, 9)),
        make_page_body(range(2, 6)),
        make_page_body([1, 2]),
        make_page_body([1]),
    )
    assert collect_column(histories.merge_futures_pages(pages), "opentime") == [
        day_millis(day) for day in range(1, 8)
    ]


def test_new_bars_match_applying_polls_sequentially(spark, short_segments):
    rng = random.Random(5)
    polls = []
    for page_id in range(600):
        days = [page_id // 2 + rng.randrange(8) for _ in range(rng.randrange(8))]
        polls.append(
            (
                minute_timestamp(page_id // 6 + rng.randrange(2)),
                page_id,
                rng.choice("AAAB"),
                days,
            )
        )
    initial_cursors = [
        (1, "A", day_millis(20)),
        (2, "A", day_millis(200)),
        (3, "B", day_millis(-1)),
    ]

    expected = []
    for coin_id, symbol, cursor in initial_cursors:
        for _, page_id, _, days in sorted(poll for poll in polls if poll[2] == symbol):
            new_bar_indices = {
                day_millis(day): days.index(day)
                for day in days[:-2]
                if day_millis(day) > cursor
            }
            expected += [
                (coin_id, time, *values(f"{page_id}.{index}"))
                for time, index in new_bar_indices.items()
            ]
            cursor = max(new_bar_indices, default=cursor)

    rows = [
        (
            page_id,
            symbol,
            0,
            fetched_at,
            200,
            json.dumps(
                [[day_millis(n), *values(f"{page_id}.{i}")] for i, n in enumerate(days)]
            ),
        )
        for fetched_at, page_id, symbol, days in polls + polls[::3]
    ]
    cursors = make_df(
        spark, initial_cursors, "coin_id bigint, symbol string, opentime bigint"
    )
    assert_same_rows(
        histories.get_new_bars(make_df(spark, rows, "update_pages"), cursors), expected
    )


def test_resume_points_match_sequential_traversal_of_long_interleaved_chains(spark):
    rng = random.Random(8)
    links = {
        "finished": {
            end: max(end - rng.randint(1, 3), 0) if end else None for end in range(700)
        },
        "broken": {
            end: end - rng.randint(1, 3) for end in range(700) if not 300 < end < 305
        },
        "single": {4: None},
    }
    expected = [("unusable", 0, False, 9)]
    for series, next_cursors in links.items():
        cursor, page_count = max(next_cursors), 0
        while cursor in next_cursors:
            cursor, page_count = next_cursors[cursor], page_count + 1
        expected.append((series, page_count, cursor is None, cursor))

    rows = [
        (series, end, 0, end, True, cursor)
        for series, pages in links.items()
        for end, cursor in pages.items()
    ]
    schema = "symbol string, end_time bigint, fetched_at int, page_id bigint, usable boolean, wanted bigint"
    pages = make_df(
        spark,
        [*rows, ("unusable", 9, 0, 1, None, None), ("unusable", 5, 0, 2, True, None)],
        schema,
    )
    assert_same_rows(chains.resume_points(pages, ["symbol"]), expected)
