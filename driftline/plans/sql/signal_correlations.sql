SELECT symbol, count(*) AS day_count,
       CASE WHEN day_count >= 3 THEN nullif(corr(ema_forecast, breakout_forecast), 'NaN') END AS r_ema_breakout,
       CASE WHEN day_count >= 3 THEN nullif(corr(ema_forecast, bollinger_forecast), 'NaN') END AS r_ema_bollinger,
       CASE WHEN day_count >= 3 THEN nullif(corr(breakout_forecast, bollinger_forecast), 'NaN') END
           AS r_breakout_bollinger
FROM combined_forecast WHERE signal_count = 3 GROUP BY symbol
