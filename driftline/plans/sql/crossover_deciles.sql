-- The decile of every crossover forecast, both within its symbol and in the pool of days with a close and an outcome.
WITH days AS (
    SELECT * FROM ema_cross JOIN daily_returns USING (symbol, opentime) WHERE forecast IS NOT NULL
), members AS (
    SELECT false AS pooled, symbol AS pool, * FROM days
    UNION ALL SELECT true, '', * FROM days WHERE close IS NOT NULL AND next_ret IS NOT NULL
), edges AS (
    SELECT pooled, pool, list_distinct(list_transform(
        list_transform(range(11), lambda j: j * (len(sorted) - 1)),
        lambda t: sorted[t // 10 + 1] + (sorted[(t + 9) // 10 + 1] - sorted[t // 10 + 1]) * (t % 10) / 10
    )) AS edges
    FROM (SELECT pooled, pool, list(forecast ORDER BY forecast) AS sorted FROM members GROUP BY ALL)
)
SELECT pooled, symbol, opentime, forecast, next_ret,
       CASE WHEN len(edges) > 1 THEN greatest(len(list_filter(edges, lambda edge: edge < forecast)) - 1, 0)::INT END
           AS decile
FROM members JOIN edges USING (pooled, pool)
