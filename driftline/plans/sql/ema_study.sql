SELECT symbol, pair_count, r, p_value,
       sized.sharpe AS sharpe_position, plain.sharpe AS sharpe_forecast, total_return
FROM sharpe_position sized
JOIN sharpe_forecast plain USING (symbol)
JOIN (SELECT symbol, sum(pnl) AS total_return FROM forecast_returns GROUP BY symbol) USING (symbol)
JOIN pearson_same_day USING (symbol)
