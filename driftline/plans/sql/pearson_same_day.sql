SELECT symbol, coalesce(pair_count, 0) AS pair_count, r, p_value
FROM (SELECT DISTINCT symbol FROM load_closes)
LEFT JOIN (SELECT * FROM correlation_tests WHERE study = 'same_day') USING (symbol)
