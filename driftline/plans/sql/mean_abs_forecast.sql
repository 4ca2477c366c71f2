SELECT symbol, avg(abs(raw)) AS mean_abs_raw FROM ema_cross GROUP BY symbol
