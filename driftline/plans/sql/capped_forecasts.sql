SELECT symbol, opentime, scaled, forecast, abs(scaled) > 20 AS is_capped FROM ema_cross WHERE scaled IS NOT NULL
