WITH days AS (
    SELECT symbol, lookback, date_trunc('quarter', opentime)::DATE AS quarter, forecast / 10 * next_ret AS pnl
    FROM lookback_sweep
)
SELECT symbol, quarter_start, lookback,
       19 * avg(pnl) FILTER (quarter < quarter_start)
           / stddev_samp(pnl) FILTER (quarter < quarter_start) AS train_sharpe,
       count(*) FILTER (quarter = quarter_start) AS test_days, sum(pnl) FILTER (quarter = quarter_start) AS test_return
FROM (SELECT DISTINCT symbol, quarter AS quarter_start FROM days) JOIN days USING (symbol)
GROUP BY symbol, quarter_start, lookback
HAVING count(*) FILTER (quarter < quarter_start) >= 60 AND count(DISTINCT pnl) FILTER (quarter < quarter_start) > 1
QUALIFY row_number() OVER (PARTITION BY symbol, quarter_start ORDER BY train_sharpe DESC, lookback) = 1
