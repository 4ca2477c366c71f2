SELECT symbol, 19 * avg(position_ret) / nullif(stddev_samp(position_ret), 0) AS sharpe
FROM forecast_position GROUP BY symbol
