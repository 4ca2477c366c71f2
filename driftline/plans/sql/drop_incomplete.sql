SELECT symbol, opentime, close, ret, next_ret, unit_forecast
FROM daily_returns JOIN breakout USING (symbol, opentime)
WHERE ret + next_ret + unit_forecast IS NOT NULL
