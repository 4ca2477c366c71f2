SELECT * EXCLUDE (lookback) FROM lookback_sweep WHERE lookback = 30
