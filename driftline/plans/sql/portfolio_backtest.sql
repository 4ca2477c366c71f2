WITH markets AS (
    SELECT DISTINCT symbol, opentime, avg(quote_volume) OVER (PARTITION BY symbol ORDER BY opentime) AS liquidity
    FROM load_close_volume
), filled AS (
    SELECT opentime, member, abs(coins) * price AS exposure, abs(order_coins) * price AS value,
           value * (0.0005 + 0.0005 + 0.05 * if(liquidity > 0, sqrt(value / abs(liquidity)), 1)) AS paid,
           lag(coins) OVER days * (price - lag(price) OVER days) AS earned
    FROM rebalance_orders ASOF JOIN markets USING (symbol, opentime)
    WINDOW days AS (PARTITION BY symbol ORDER BY opentime)
), daily AS (
    SELECT opentime, count(*) FILTER (member) AS member_count, coalesce(sum(exposure), 0) AS gross_exposure,
           coalesce(sum(value), 0) AS traded_value, coalesce(sum(paid), 0) AS cost,
           coalesce(sum(earned), 0) AS gross_pnl, gross_pnl - cost AS net_pnl
    FROM (SELECT DISTINCT opentime FROM load_closes) LEFT JOIN filled USING (opentime)
    WHERE opentime >= (SELECT min(opentime) FROM filled) GROUP BY opentime
)
SELECT *, greatest(max(equity) OVER (ORDER BY opentime), 100000) - equity AS drawdown
FROM (SELECT *, 100000 + sum(net_pnl) OVER (ORDER BY opentime) AS equity FROM daily)
