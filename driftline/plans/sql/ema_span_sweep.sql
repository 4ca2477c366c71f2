SELECT symbol, fast_span, slow_span, count(pnl) AS day_count, sum(pnl) AS total_return,
       19 * avg(pnl) / nullif(stddev_samp(pnl), 0) AS sharpe
FROM (
    SELECT symbol, fast.span AS fast_span, slow.span AS slow_span, fast.average - slow.average AS raw,
           10 * raw / nullif(avg(abs(raw)) OVER (PARTITION BY symbol, fast.span), 0) AS scaled,
           sign(scaled) * least(abs(scaled), 20) / 10 * next_ret AS pnl
    FROM moving_averages fast
    JOIN moving_averages slow USING (symbol, opentime)
    JOIN daily_returns USING (symbol, opentime)
    WHERE slow.span = 8 * fast.span
)
GROUP BY ALL
