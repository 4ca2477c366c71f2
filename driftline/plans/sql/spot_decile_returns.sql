WITH members AS (
    SELECT * FROM spot_ema_forecast JOIN spot_returns USING (symbol, bar_interval, opentime) WHERE forecast IS NOT NULL
), edges AS (
    SELECT symbol, bar_interval, list_distinct(list_transform(
        list_transform(range(11), lambda j: j * (len(sorted) - 1)),
        lambda t: sorted[t // 10 + 1] + (sorted[(t + 9) // 10 + 1] - sorted[t // 10 + 1]) * (t % 10) / 10
    )) AS edges
    FROM (SELECT symbol, bar_interval, list(forecast ORDER BY forecast) AS sorted FROM members GROUP BY ALL)
)
SELECT symbol, bar_interval, decile, count(*) AS row_count, avg(next_ret) AS mean_next_ret
FROM (
    SELECT *, greatest(len(list_filter(edges, lambda edge: edge < forecast)) - 1, 0)::INT AS decile
    FROM members JOIN edges USING (symbol, bar_interval) WHERE len(edges) > 1
)
GROUP BY ALL
