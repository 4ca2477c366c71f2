SELECT symbol, bar_interval, opentime, closeprice AS close,
       CASE WHEN count(closeprice) OVER recent = 60 THEN min(closeprice) OVER recent END AS rolling_low,
       CASE WHEN count(closeprice) OVER recent = 60 THEN max(closeprice) OVER recent END AS rolling_high,
       20 * (2 * (closeprice - rolling_low) / nullif(rolling_high - rolling_low, 0) - 1) AS forecast
FROM latest_spot_bars WINDOW recent AS (PARTITION BY symbol, bar_interval ORDER BY opentime ROWS 59 PRECEDING)
QUALIFY opentime = max(opentime) OVER (PARTITION BY symbol, bar_interval)
