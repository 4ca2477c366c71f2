WITH recent AS (
    SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY opentime ROWS 59 PRECEDING) AS closes FROM daily_returns
), days AS (
    SELECT *, list_reverse(closes)[:lookback] AS frame,
           CASE WHEN list_count(frame) = lookback AND next_ret IS NOT NULL
                THEN 20 * (2 * (close - list_min(frame)) / nullif(list_max(frame) - list_min(frame), 0) - 1)
           END AS forecast,
           forecast / 10 * next_ret AS pnl
    FROM (SELECT *, unnest([20, 30, 40, 50, 60]) AS lookback FROM recent)
)
SELECT symbol, lookback, count(pnl) AS day_count, 19 * avg(pnl) / nullif(stddev_samp(pnl), 0) AS sharpe,
       CASE WHEN day_count >= 3 THEN nullif(corr(forecast, next_ret), 'NaN') END AS r
FROM days GROUP BY symbol, lookback
