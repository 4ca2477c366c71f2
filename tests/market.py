"""A small synthetic market dataset covering edge cases in stored rows and raw API responses."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

DAY_MS = 86_400_000
FIRST_DAY_MS = 1_672_531_200_000
NUM_DAYS = 430

# Deliberately malformed numbers, followed by valid numbers in unusual formats.
UNPARSEABLE_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "n/a",
    "1,25",
    "1d",
    "0x1p3",
    "1e999",
    "\t1",
    "１２",
]
EDGE_CASE_NUMBERS = [" 1.25 ", "1.25E+00", "+.5", "7.", "-3", "0"]
# Deliberately malformed response bodies.
BAD_BODIES = [
    None,
    "",
    " ",
    "[[1,",
    "<html>busy</html>",
    '{"code":-1,"msg":"slow down"}',
    "null",
    "7",
    "[] []",
    "[]",
]
BAD_ELEMENTS = [
    None,
    {"t": 1},
    '[1,"1","1","1","1","1"]',
    [],
    [FIRST_DAY_MS, "1", "1", "1", "1"],
    [str(FIRST_DAY_MS), "1", "1", "1", "1", "1"],
    [FIRST_DAY_MS + 0.5, "1", "1", "1", "1", "1"],
    [2**63, "1", "1", "1", "1", "1"],
    [FIRST_DAY_MS, "1", "1", None, "1", "1"],
    [FIRST_DAY_MS, "1", "1", "1", 1, "1"],
]


def day_millis(day: int) -> int:
    return FIRST_DAY_MS + day * DAY_MS


def minute_timestamp(minute: int) -> datetime:
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(minutes=minute)


def values(close: object = "1") -> list[str]:
    return ["1", "2", "0.5", str(close), "10"]


def make_bar(coin_id: int | None, day: int, close: object = "1") -> tuple:
    return (coin_id, day_millis(day), *values(close))


def make_page_body(days: Iterable[int], close: object = "1") -> str:
    return json.dumps(
        [
            [day_millis(day), *values(close), day_millis(day + 1) - 1, "0"]
            for day in days
        ]
    )


def make_listing_body(*symbols: str, status: str = "TRADING") -> str:
    entries = [
        {"symbol": symbol, "status": status, "contractType": "PERPETUAL"}
        for symbol in symbols
    ]
    return json.dumps({"symbols": entries})


def random_walk(seed: object, length: int, start: float = 100.0) -> list[float]:
    rng = random.Random(seed)
    return [start := start * math.exp(rng.gauss(0, 0.03)) for _ in range(length)]


def make_ohlcv_values(closes: Sequence[float]) -> list[list[str]]:
    """Return the five OHLCV strings of a valid bar for each close price."""
    rng = random.Random(closes[0])
    return [
        [
            f"{value:.6f}"
            for value in (
                open_price,
                max(open_price, close) * rng.uniform(1, 1.02),
                min(open_price, close) * rng.uniform(0.98, 1),
                close,
                rng.uniform(0, 1e5),
            )
        ]
        for open_price, close in zip([closes[0], *closes], closes)
    ]


def history(coin_id: int | None, days: Sequence[int]) -> list[tuple]:
    ohlcv_rows = make_ohlcv_values(random_walk(coin_id or 0, len(days)))
    return [(coin_id, day_millis(day), *row) for day, row in zip(days, ohlcv_rows)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all eight input tables, each with its rows in a reproducible random order."""
    tables = {
        "instruments": list(_INSTRUMENTS.items()),
        "bars": _make_bars(),
        "spot_bars": _make_spot_bars(),
        "history_pages": _make_history_pages(),
        "update_pages": _make_update_pages(),
        "spot_pages": _make_spot_pages(),
        "futures_info": _make_listings(),
        "spot_info": _make_listings(),
    }
    return {
        name: random.Random(name).sample(rows, len(rows))
        for name, rows in tables.items()
    }


_INSTRUMENTS = {
    1: "VOQULUSDT",
    2: "GAPUSDT",
    3: "LATEUSDT",
    4: "GONEUSDT",
    5: "FLATUSDT",
    6: "JUNKUSDT",
    7: "ONEUSDT",
    8: "TWINUSDT",
    9: "TWINUSDT",
    10: "TWICEUSDT",
    11: "EMPTYUSDT",
    12: "𝒳USDT",
    13: "ｘUSDT",
    14: "KWGJHKUSDT",
    15: "GJNNQZUSDT",
    20: "lowerusdt",
    21: "SPACEUSDT ",
    22: "USDTBTC",
}


def _make_bars() -> list[tuple]:
    rows = history(1, range(NUM_DAYS)) + history(1, range(NUM_DAYS))[-3:] * 120
    rows += history(2, [day for day in range(NUM_DAYS) if day % 97 not in (5, 63, 64)])
    rows += (
        history(3, range(300, NUM_DAYS))
        + history(4, range(30, 200))
        + history(7, [100])
    )
    rows += [(5, day_millis(day), *["0.1"] * 5) for day in range(20, NUM_DAYS)]
    rows += [
        make_bar(6, day, raw_close) for day, raw_close in enumerate(UNPARSEABLE_NUMBERS)
    ]
    rows += (
        history(8, range(250))
        + history(9, range(200, NUM_DAYS))
        + history(10, range(200, 400)) * 2
    )
    rows += history(12, range(66, NUM_DAYS - 12)) + [
        make_bar(12, NUM_DAYS - 12 + 2 * i, raw_close)
        for i, raw_close in enumerate(EDGE_CASE_NUMBERS)
    ]
    rows += history(13, [day for day in range(NUM_DAYS) if day not in (150, 240)])
    rows += [make_bar(13, 150, "0"), make_bar(13, 240, "n/a")]
    rows += history(
        14, [day for day in range(40, NUM_DAYS - 9) if day != 300]
    ) + history(15, range(400, 420))
    for coin_id in (20, 21, 22, 99, None):
        rows += history(coin_id, range(NUM_DAYS - 5, NUM_DAYS + (coin_id == 99) * 9))
    rows += [
        (1, day_millis(0) + 999, *values(500)),
        (2, day_millis(0) - DAY_MS // 2, *values()),
        (22, -1500, *values()),
    ]
    return [row for row in rows if row[1] != day_millis(10)]


def _make_history_pages() -> list[tuple]:
    responses = [
        ("EMPTYUSDT", 9, 0, make_page_body(range(5, 9))),
        ("EMPTYUSDT", 5, 1, make_page_body(range(2, 6))),
        ("EMPTYUSDT", 5, 1, make_page_body(range(2, 6), close="1.50")),
        ("EMPTYUSDT", 2, 2, json.dumps(json.loads(make_page_body([1, 2])), indent=2)),
        ("EMPTYUSDT", 1, 3, make_page_body([1])),
        ("GAPUSDT", 70, 5, make_page_body(range(60, 71))),
        ("GAPUSDT", 70, 4, make_page_body(range(58, 71), close="2")),
        ("GAPUSDT", 60, 6, make_page_body(range(61, 66))),
        (
            "TWINUSDT",
            260,
            0,
            json.dumps(
                BAD_ELEMENTS
                + json.loads(make_page_body(range(245, 255)))
                + BAD_ELEMENTS
            ),
        ),
        ("NEWUSDT", 3, 0, make_page_body([1, 1, 2, 3])),
        *(("BROKENUSDT", i, 0, body) for i, body in enumerate(BAD_BODIES)),
    ]
    return [
        (i, symbol, day_millis(end_day), minute_timestamp(fetch_minute), 200, body)
        for i, (symbol, end_day, fetch_minute, body) in enumerate(responses)
    ]


def _make_update_pages() -> list[tuple]:
    rng = random.Random("polls")
    rows = []
    for page_id in range(70):
        days = [NUM_DAYS - 3 + rng.randrange(14) for _ in range(rng.randrange(9))]
        elements = json.loads(make_page_body(days, close=100 + page_id)) + rng.sample(
            BAD_ELEMENTS, page_id % 2
        )
        body = (
            json.dumps(elements) if page_id >= len(BAD_BODIES) else BAD_BODIES[page_id]
        )
        symbol = rng.choice(
            ["VOQULUSDT", "TWINUSDT", "GONEUSDT", "EMPTYUSDT", "NEWUSDT", "lowerusdt"]
        )
        rows.append(
            (
                page_id,
                symbol,
                0,
                minute_timestamp(rng.randrange(5)),
                rng.choice([200, 429, None]),
                body,
            )
        )
    return rows + rows[::4]


def _make_spot_bars() -> list[tuple]:
    rng = random.Random("spot")
    second_offsets = [*range(400), *range(86_390, 86_800), *range(10**6, 10**8, 10**6)]
    series = {
        ("VOQULUSDT", "1s"): [
            FIRST_DAY_MS + second * 1000 for second in second_offsets
        ],
        ("VOQULUSDT", "1d"): [day_millis(day) for day in range(-2, 200)],
        ("GAPUSDT", "1d"): [day_millis(day) for day in range(64)],
        ("ONEUSDT", "1d"): [-1],
        ("lowerusdt", "1h"): [FIRST_DAY_MS + hour * 3_600_000 for hour in range(61)],
    }
    rows = [
        ("FLATUSDT", "1d", day_millis(day), *["0.3"] * 5, minute_timestamp(1))
        for day in range(300)
    ]
    for key, open_times in series.items():
        for open_time, ohlcv in zip(
            open_times, make_ohlcv_values(random_walk(repr(key), len(open_times)))
        ):
            rows += [(*key, open_time, *ohlcv, minute_timestamp(1))] * rng.choice(
                [1, 1, 1, 2]
            )
            if rng.random() < 0.05:
                ohlcv[rng.randrange(5)] = rng.choice(
                    [None, *UNPARSEABLE_NUMBERS, *EDGE_CASE_NUMBERS]
                )
                rows.append(
                    (*key, open_time, *ohlcv, minute_timestamp(rng.choice([0, 2])))
                )
    return (
        rows
        + [("JUNKUSDT", "1m", FIRST_DAY_MS, *[None] * 5, minute_timestamp(0))] * 500
    )


def _make_spot_pages() -> list[tuple]:
    responses = [
        ("VOQULUSDT", 1200, 1, make_page_body(range(190, 1190))),
        ("VOQULUSDT", 190, 0, make_page_body(range(180, 191))),
        ("GAPUSDT", 1000, 3, make_page_body(range(1000))),
        ("GAPUSDT", 1000, 4, make_page_body(range(1000, 2000))),
        (
            "NEWUSDT",
            5,
            0,
            json.dumps(json.loads(make_page_body([1, 2])) + BAD_ELEMENTS),
        ),
        ("UNLISTEDUSDT", 5, 0, make_page_body([1, 2, 3])),
        *(("BROKENUSDT", -i, 0, body) for i, body in enumerate(BAD_BODIES)),
    ]
    return [
        (
            i,
            symbol,
            "1d",
            day_millis(end_day),
            minute_timestamp(fetch_minute),
            200 if i % 3 else 503,
            body,
        )
        for i, (symbol, end_day, fetch_minute, body) in enumerate(responses)
    ]


def _make_listings() -> list[tuple]:
    rng = random.Random("listings")
    valid_entry = {
        "symbol": "ODDUSDT",
        "status": "TRADING",
        "contractType": "PERPETUAL",
        "baseAsset": "O",
        "quoteAsset": "",
    }
    edge_case_entries = [
        None,
        3,
        ["ODDUSDT"],
        {"Symbol": "CASEUSDT", "status": "TRADING", "contractType": "PERPETUAL"},
    ]
    edge_case_entries += [
        valid_entry | {field: value}
        for field in valid_entry
        for value in (None, "", 5, "trading")
    ]
    bodies = [
        *BAD_BODIES,
        json.dumps({"symbols": valid_entry}),
        json.dumps({"symbols": edge_case_entries}),
    ]
    bodies += [
        make_listing_body("NEWUSDT", "EMPTYUSDT", "GAPUSDT", "TWINUSDT", "NEWUSDT")
    ]
    bodies += [make_listing_body("GONEUSDT", status="SETTLING")]
    bodies += [
        make_listing_body("VOQULUSDT", status=rng.choice(["TRADING", "HALT"]))
        for _ in range(250)
    ]
    return [
        (i, minute_timestamp(rng.randrange(100)), 200, body)
        for i, body in enumerate(bodies)
    ]
