SELECT symbol, opentime, close, ret, next_ret, ema_fast, ema_slow, raw,
       10 * raw / nullif(mean_abs_raw, 0) AS scaled, sign(scaled) * least(abs(scaled), 20) AS forecast
FROM daily_returns JOIN ema USING (symbol, opentime) JOIN expanding_mean_abs USING (symbol, opentime)
