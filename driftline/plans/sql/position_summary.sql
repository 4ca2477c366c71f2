SELECT symbol, max(annual_risk) AS annual_risk, avg(coins) AS mean_position,
       stddev_samp(position_ret) * sqrt(365) AS portfolio_volatility
FROM vol_target_position GROUP BY symbol
