SELECT symbol, decile, count(*) AS row_count, count(next_ret) AS return_count, avg(next_ret) AS mean_next_ret
FROM crossover_deciles WHERE NOT pooled AND decile IS NOT NULL GROUP BY ALL
