SELECT symbol, opentime, mid - 2 * deviation AS band_low, mid AS band_mid, mid + 2 * deviation AS band_high,
       2 * (close - band_low) / nullif(band_high - band_low, 0) - 1 AS unit_forecast
FROM (
    SELECT *, CASE WHEN count(close) OVER recent = 30 THEN avg(close) OVER recent END AS mid,
           CASE WHEN min(close) OVER recent < max(close) OVER recent THEN stddev_pop(close) OVER recent ELSE 0 END
               AS deviation
    FROM align_calendar WINDOW recent AS (PARTITION BY symbol ORDER BY opentime ROWS 29 PRECEDING)
)
