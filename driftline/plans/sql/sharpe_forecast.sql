SELECT symbol, 19 * avg(pnl) / nullif(stddev_samp(pnl), 0) AS sharpe FROM forecast_returns GROUP BY symbol
