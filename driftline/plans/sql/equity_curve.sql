SELECT *, CASE WHEN pnl IS NOT NULL THEN sum(pnl) OVER (PARTITION BY symbol ORDER BY opentime) END AS equity
FROM forecast_returns
