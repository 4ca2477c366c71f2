SELECT symbol, count(*) AS bar_count, avg(quote_volume) AS avg_quote_volume
FROM load_close_volume WHERE quote_volume IS NOT NULL GROUP BY symbol
