SELECT symbol, opentime, ema_fast - ema_slow AS raw, avg(abs(raw)) OVER (PARTITION BY symbol) AS mean_abs_raw,
       10 * raw / nullif(mean_abs_raw, 0) AS scaled, sign(scaled) * least(abs(scaled), 20) AS forecast
FROM ema
