SELECT symbol, opentime,
       CASE WHEN count(close) OVER recent = 60 THEN min(close) OVER recent END AS rolling_low,
       CASE WHEN count(close) OVER recent = 60 THEN max(close) OVER recent END AS rolling_high
FROM align_calendar WINDOW recent AS (PARTITION BY symbol ORDER BY opentime ROWS 59 PRECEDING)
