-- The quartiles of three kinds of market: all futures, the futures known at each time, and spot series by interval.
WITH members AS (
    SELECT 'futures' AS market, * FROM avg_quote_volume
    UNION ALL BY NAME
    SELECT DISTINCT 'so_far' AS market, symbol, opentime, count(*) OVER so_far AS bar_count,
           avg(quote_volume) OVER so_far AS avg_quote_volume
    FROM load_close_volume WINDOW so_far AS (PARTITION BY symbol ORDER BY opentime)
    QUALIFY bar_count >= 365 AND avg_quote_volume IS NOT NULL
    UNION ALL BY NAME
    SELECT 'spot' AS market, symbol, bar_interval, count(*) AS bar_count, avg(closeprice * volume) AS avg_quote_volume
    FROM latest_spot_bars WHERE ends_with(symbol, 'USDT') AND closeprice * volume IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (edges), 'Q' || (1 + len(list_filter(edges, lambda edge: edge < avg_quote_volume))) AS quartile
FROM (
    SELECT *, quantile_cont(avg_quote_volume, [0.25, 0.5, 0.75])
                  OVER (PARTITION BY market, opentime, bar_interval) AS edges
    FROM members
)
