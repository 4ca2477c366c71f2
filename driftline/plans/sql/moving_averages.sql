-- Every symbol's exponential moving average at each span in use. A step is a row that starts or updates it.
WITH RECURSIVE numbered AS (
    SELECT *, unnest([2, 4, 8, 16, 32, 64, 128, 256]) AS span
    FROM (
        SELECT symbol, opentime, close, row_number() OVER days AS place,
               first_value(close IGNORE NULLS) OVER days AS base
        FROM align_calendar WINDOW days AS (PARTITION BY symbol ORDER BY opentime)
    )
), steps AS (
    SELECT symbol, span, place, input, row_number() OVER days AS step, place - lag(place) OVER days AS gap
    FROM (
        SELECT *, CASE WHEN place > span THEN close
                       WHEN place = span THEN base + avg(close - base) OVER (PARTITION BY symbol, span ORDER BY place)
                  END AS input
        FROM numbered
    )
    WHERE input IS NOT NULL WINDOW days AS (PARTITION BY symbol, span ORDER BY place)
), walk AS (
    SELECT symbol, span, step, place, input AS average FROM steps WHERE step = 1
    UNION ALL
    SELECT symbol, span, steps.step, steps.place,
           average + 2 / (span + 1) / (pow(1 - 2 / (span + 1), gap) + 2 / (span + 1)) * (input - average)
    FROM walk JOIN steps USING (symbol, span) WHERE steps.step = walk.step + 1
)
SELECT symbol, span, opentime,
       last_value(average IGNORE NULLS) OVER (PARTITION BY symbol, span ORDER BY place) AS average
FROM numbered LEFT JOIN walk USING (symbol, span, place)
