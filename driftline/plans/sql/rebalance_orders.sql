WITH known AS (
    SELECT symbol, opentime, close, forecast, history_rows, stddev_samp(ret) OVER so_far AS deviation,
           last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER so_far AS price
    FROM daily_returns
    LEFT JOIN combined_forecast USING (symbol, opentime)
    LEFT JOIN point_in_time_universe USING (symbol, opentime)
    WINDOW so_far AS (PARTITION BY symbol ORDER BY opentime)
), sized AS (
    SELECT symbol, opentime, member, price,
           if(member, forecast * 100000 * 0.2 / (10 * close * 19 * deviation * count_if(member) OVER today), 0) AS coins
    FROM (SELECT *, (history_rows > 0 AND close > 0 AND forecast IS NOT NULL AND deviation > 0) IS TRUE AS member
          FROM known)
    WINDOW today AS (PARTITION BY opentime)
)
SELECT *, coins - lag(coins, 1, 0) OVER days AS order_coins
FROM sized WINDOW days AS (PARTITION BY symbol ORDER BY opentime)
QUALIFY member OR lag(member) OVER days
