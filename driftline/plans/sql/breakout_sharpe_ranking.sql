SELECT symbol, count(pnl) AS day_count, 19 * avg(pnl) / stddev_samp(pnl) AS sharpe,
       row_number() OVER (ORDER BY sharpe DESC, symbol) AS sharpe_rank
FROM (
    SELECT symbol, min(close) OVER recent AS bottom, max(close) OVER recent AS top,
           20 * (2 * (close - bottom) / nullif(top - bottom, 0) - 1) / 10 * next_ret AS pnl
    FROM seasoned_days WINDOW recent AS (PARTITION BY symbol ORDER BY opentime ROWS 59 PRECEDING)
    QUALIFY count(close) OVER recent = 60
)
GROUP BY symbol HAVING min(pnl) < max(pnl)
