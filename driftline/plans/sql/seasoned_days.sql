-- The symbols with a year of history, padded to their own calendar, with the next day's return.
WITH panel AS (
    SELECT symbol, opentime, max(highprice) AS high, min(lowprice) AS low, max(closeprice) AS close
    FROM usdt_bars WHERE has_history GROUP BY ALL
), padded AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY opentime) AS price
    FROM (
        SELECT symbol, unnest((SELECT list(DISTINCT opentime) FROM panel)) AS opentime
        FROM (SELECT DISTINCT symbol FROM panel)
    )
    LEFT JOIN panel USING (symbol, opentime)
)
SELECT *, lead(price) OVER (PARTITION BY symbol ORDER BY opentime) / nullif(price, 0) - 1 AS next_ret FROM padded
