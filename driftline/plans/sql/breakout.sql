SELECT symbol, opentime, rolling_low, rolling_high,
       2 * (close - rolling_low) / nullif(rolling_high - rolling_low, 0) - 1 AS unit_forecast,
       20 * unit_forecast AS forecast
FROM rolling_extrema JOIN align_calendar USING (symbol, opentime)
