"""Schema definitions for the stored tables and the landed exchange responses."""

from __future__ import annotations

# A bar's OHLCV columns, in the order the exchange sends them. They are stored as raw strings.
BAR_VALUES = ("openprice", "highprice", "lowprice", "closeprice", "volume")

_BAR_VALUES_DDL = ", ".join(f"{name} string" for name in BAR_VALUES)
_RESPONSE_DDL = "fetched_at timestamp, http_status int, body string"

# opentime, start_time and end_time are epoch milliseconds.
SCHEMAS = {
    "instruments": "id bigint, symbol string",
    "bars": f"coin_id bigint, opentime bigint, {_BAR_VALUES_DDL}",
    "spot_bars": f"symbol string, bar_interval string, opentime bigint, {_BAR_VALUES_DDL}, fetched_at timestamp",
    "history_pages": f"page_id bigint, symbol string, end_time bigint, {_RESPONSE_DDL}",
    "update_pages": f"page_id bigint, symbol string, start_time bigint, {_RESPONSE_DDL}",
    "spot_pages": f"page_id bigint, symbol string, bar_interval string, end_time bigint, {_RESPONSE_DDL}",
    "futures_info": f"snapshot_id bigint, {_RESPONSE_DDL}",
    "spot_info": f"snapshot_id bigint, {_RESPONSE_DDL}",
}

# Tables present in every store.
CORE_TABLES = ("instruments", "bars")
