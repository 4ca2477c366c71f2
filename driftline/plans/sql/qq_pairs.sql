SELECT symbol, generate_subscripts(forecasts, 1) AS value_rank, unnest(forecasts) AS unit_forecast,
       unnest(outcomes) AS next_ret
FROM (
    SELECT symbol, list_sort(list(unit_forecast)) AS forecasts, list_sort(list(next_ret)) AS outcomes
    FROM daily_returns JOIN breakout USING (symbol, opentime)
    WHERE unit_forecast + next_ret IS NOT NULL GROUP BY symbol
)
