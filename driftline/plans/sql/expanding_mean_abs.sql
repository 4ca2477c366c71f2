SELECT symbol, opentime, ema_fast - ema_slow AS raw,
       avg(abs(raw)) OVER (PARTITION BY symbol ORDER BY opentime) AS mean_abs_raw
FROM ema
