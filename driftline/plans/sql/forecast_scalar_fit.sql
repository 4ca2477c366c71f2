-- The capped mean is concave in the multiplier, so Newton's method from the plain scalar ends at the exact root.
WITH RECURSIVE sized AS (
    SELECT symbol, list(abs(raw)) AS sizes, count(*) AS row_count, count(*) FILTER (raw != 0) AS moving,
           10 / nullif(avg(abs(raw)), 0) AS plain_scalar
    FROM ema_cross WHERE raw IS NOT NULL GROUP BY symbol
), newton AS (
    SELECT symbol, sizes, 0 AS step, plain_scalar AS scalar FROM sized WHERE 2 * moving > row_count
    UNION ALL
    SELECT symbol, sizes, step + 1,
           (10 * len(sizes) - 20 * len(list_filter(sizes, lambda size: size * scalar > 20)))
               / list_sum(list_filter(sizes, lambda size: size * scalar <= 20))
    FROM newton WHERE step < 100
)
SELECT symbol, row_count, plain_scalar, scalar AS fitted_scalar
FROM sized LEFT JOIN (SELECT symbol, scalar FROM newton WHERE step = 100) USING (symbol)
