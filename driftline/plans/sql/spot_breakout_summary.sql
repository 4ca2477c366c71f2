WITH earned AS (
    SELECT *, breakout_forecast / 10 * next_ret AS pnl,
           sum(pnl) OVER (PARTITION BY symbol, bar_interval ORDER BY opentime) AS equity
    FROM spot_band_forecasts JOIN spot_returns USING (symbol, bar_interval, opentime)
    WHERE breakout_forecast + next_ret IS NOT NULL
)
SELECT symbol, bar_interval, count(*) AS bar_count, sum(pnl) AS total_return,
       avg(pnl) / nullif(stddev_samp(pnl), 0) AS sharpe_per_bar, max(greatest(peak, 0) - equity) AS max_drawdown
FROM (SELECT *, max(equity) OVER (PARTITION BY symbol, bar_interval ORDER BY opentime) AS peak FROM earned)
GROUP BY ALL
