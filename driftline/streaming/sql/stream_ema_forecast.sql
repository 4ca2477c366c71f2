SELECT symbol, epoch_ms(opentime) AS opentime, place AS bar_count, ema_fast, ema_slow, forecast
FROM unpadded_crossovers WHERE NOT is_spot
QUALIFY place = max(place) OVER (PARTITION BY symbol)
