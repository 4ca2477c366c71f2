SELECT symbol, opentime, next_ret, sum(next_ret) OVER (PARTITION BY symbol ORDER BY opentime) AS equity
FROM forecast_outcomes
