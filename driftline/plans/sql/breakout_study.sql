SELECT symbol, coalesce(complete_rows, 0) AS complete_rows, coalesce(pair_count, 0) AS pair_count,
       r, p_value, total_return
FROM (SELECT DISTINCT symbol FROM load_closes)
LEFT JOIN (SELECT symbol, count(*) AS complete_rows, sum(pnl) AS total_return FROM breakout_returns GROUP BY symbol)
    USING (symbol)
LEFT JOIN pearson_next_day USING (symbol)
