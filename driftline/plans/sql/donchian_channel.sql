SELECT symbol, opentime, channel_low, (channel_low + channel_high) / 2 AS channel_mid, channel_high
FROM (
    SELECT *, CASE WHEN count(low) OVER recent = 50 THEN min(low) OVER recent END AS channel_low,
           CASE WHEN count(high) OVER recent = 50 THEN max(high) OVER recent END AS channel_high
    FROM seasoned_days WINDOW recent AS (PARTITION BY symbol ORDER BY opentime ROWS 49 PRECEDING)
)
