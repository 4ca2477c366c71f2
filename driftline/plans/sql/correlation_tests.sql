-- Both studies' correlations. For whole degrees of freedom the t-test probability is a finite series
-- (Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.3 and 26.7.4).
WITH pairs AS (
    SELECT 'same_day' AS study, symbol, scaled AS x, ret AS y
    FROM trim_rows JOIN ema_cross USING (symbol, opentime) JOIN daily_returns USING (symbol, opentime)
    UNION ALL
    SELECT 'next_day', symbol, unit_forecast, next_ret FROM drop_incomplete
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY opentime)
        BETWEEN 51 AND count(*) OVER (PARTITION BY symbol) - 60
), correlated AS (
    SELECT study, symbol, count(x + y) AS pair_count, pair_count % 2 AS odd,
           CASE WHEN pair_count >= 3 AND count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1
                THEN greatest(least(corr(x, y), 1), -1) END AS r
    FROM pairs GROUP BY study, symbol
), terms AS (
    SELECT study, symbol, product(CASE WHEN k = 0 THEN 1 ELSE (1 - r * r) * (2 * k + odd - 1) / (2 * k + odd) END)
               OVER (PARTITION BY study, symbol ORDER BY k) AS term
    FROM (SELECT *, unnest(range((pair_count - 2) // 2)) AS k FROM correlated)
)
SELECT study, symbol, pair_count, r,
       1 - CASE WHEN odd = 0 THEN abs(r) * total
                ELSE 2 / pi() * (asin(abs(r)) + abs(r) * sqrt(1 - r * r) * coalesce(total, 0)) END AS p_value
FROM correlated LEFT JOIN (SELECT study, symbol, sum(term) AS total FROM terms GROUP BY ALL) USING (study, symbol)
