SELECT symbol, opentime, max(average) FILTER (span = 8) AS ema_fast, max(average) FILTER (span = 64) AS ema_slow
FROM moving_averages GROUP BY symbol, opentime
