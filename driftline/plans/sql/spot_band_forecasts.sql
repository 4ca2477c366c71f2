SELECT symbol, bar_interval, opentime,
       CASE WHEN count(*) OVER channel = 60 AND min(close) OVER channel < max(close) OVER channel
            THEN 20 * (2 * (close - min(close) OVER channel) / (max(close) OVER channel - min(close) OVER channel) - 1)
       END AS breakout_forecast,
       CASE WHEN count(*) OVER bands = 30 AND min(close) OVER bands < max(close) OVER bands
            THEN greatest(least(5 * (close - avg(close) OVER bands) / stddev_pop(close) OVER bands, 20), -20)
       END AS bollinger_forecast
FROM spot_returns
WINDOW channel AS (PARTITION BY symbol, bar_interval ORDER BY opentime ROWS 59 PRECEDING),
       bands AS (PARTITION BY symbol, bar_interval ORDER BY opentime ROWS 29 PRECEDING)
