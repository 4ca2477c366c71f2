SELECT symbol, opentime, crossover.forecast AS ema_forecast, channel.forecast AS breakout_forecast,
       bands.forecast AS bollinger_forecast,
       list_count([ema_forecast, breakout_forecast, bollinger_forecast])::INT AS signal_count,
       list_avg([ema_forecast, breakout_forecast, bollinger_forecast]) AS forecast
FROM ema_cross_expanding crossover
JOIN breakout channel USING (symbol, opentime)
JOIN bollinger_momentum bands USING (symbol, opentime)
WHERE close IS NOT NULL
