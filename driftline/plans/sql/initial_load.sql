SELECT symbol, row_number() OVER (ORDER BY symbol) AS id, count(opentime) AS bar_count,
       min(opentime) AS first_opentime, max(opentime) AS last_opentime, arg_max(closeprice, opentime) AS last_closeprice
FROM (SELECT DISTINCT symbol FROM active_perpetuals) LEFT JOIN backfill_perp USING (symbol)
GROUP BY symbol
