WITH earned AS (
    SELECT *, signal / 10 * next_ret AS pnl, sum(pnl) OVER days AS equity,
           abs(signal - lag(signal) OVER days) / 10 AS trade
    FROM signal_days WHERE next_ret IS NOT NULL WINDOW days AS (PARTITION BY symbol, signal_name ORDER BY opentime)
)
SELECT symbol, signal_name, count(*) AS day_count, sum(pnl) AS total_return,
       19 * avg(pnl) / nullif(stddev_samp(pnl), 0) AS sharpe, max(greatest(peak, 0) - equity) AS max_drawdown,
       avg(trade) AS turnover
FROM (SELECT *, max(equity) OVER (PARTITION BY symbol, signal_name ORDER BY opentime) AS peak FROM earned)
GROUP BY ALL
