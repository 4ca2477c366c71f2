SELECT symbol, opentime,
       scaled * 100000 * 0.2 / nullif(10 * close * 19 * stddev_samp(ret) OVER (PARTITION BY symbol), 0) AS coins,
       coins * next_ret AS position_ret
FROM ema_cross JOIN daily_returns USING (symbol, opentime)
