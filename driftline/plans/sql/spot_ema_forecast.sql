SELECT symbol, bar_interval, opentime, ema_fast, ema_slow, forecast FROM unpadded_crossovers WHERE is_spot
