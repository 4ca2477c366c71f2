SELECT symbol, stddev_samp(ret) * sqrt(365) AS annual_risk FROM daily_returns GROUP BY symbol
