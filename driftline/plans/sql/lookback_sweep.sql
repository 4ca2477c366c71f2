WITH recent AS (
    SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY opentime ROWS 59 PRECEDING) AS closes FROM seasoned_days
), days AS (
    SELECT *, list_reverse(closes)[:lookback] AS frame
    FROM (SELECT *, unnest([20, 30, 40, 50, 60]) AS lookback FROM recent)
)
SELECT symbol, lookback, opentime,
       greatest(least(5 * (close - list_avg(frame)) / list_stddev_pop(frame), 20), -20) AS forecast, next_ret
FROM days WHERE list_count(frame) = lookback AND list_min(frame) < list_max(frame) AND next_ret IS NOT NULL
