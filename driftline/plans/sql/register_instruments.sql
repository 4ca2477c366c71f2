SELECT symbol, (SELECT coalesce(max(id), 0) FROM instruments) + row_number() OVER (ORDER BY symbol) AS id
FROM (SELECT symbol FROM active_perpetuals EXCEPT SELECT symbol FROM instruments)
