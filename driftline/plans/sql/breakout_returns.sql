SELECT *, CASE WHEN pnl IS NOT NULL THEN sum(pnl) OVER (PARTITION BY symbol ORDER BY opentime) END AS equity
FROM (
    SELECT symbol, opentime, unit_forecast,
           lead(close) OVER (PARTITION BY symbol ORDER BY opentime) / close - 1 AS step_ret,
           unit_forecast / 10 * step_ret AS pnl
    FROM drop_incomplete
)
