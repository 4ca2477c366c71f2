SELECT decile, count(*) AS row_count, min(forecast) AS min_forecast, max(forecast) AS max_forecast,
       avg(next_ret) AS mean_next_ret
FROM crossover_deciles WHERE pooled AND decile IS NOT NULL GROUP BY decile
