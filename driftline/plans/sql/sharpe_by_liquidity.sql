SELECT quartile, count(*) AS symbol_count, count(sharpe) AS rated_count, avg(sharpe) AS mean_sharpe,
       median(sharpe) AS median_sharpe
FROM liquidity_quartiles JOIN sharpe_forecast USING (symbol) GROUP BY quartile
