SELECT coin_id, opentime, closeprice * volume AS quote_volume FROM numeric_bars
