SELECT symbol, opentime, close,
       price / nullif(lag(price) OVER days, 0) - 1 AS ret, lead(price) OVER days / nullif(price, 0) - 1 AS next_ret
FROM (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY opentime) AS price FROM align_calendar
)
WINDOW days AS (PARTITION BY symbol ORDER BY opentime)
