-- One row per symbol, day and signal that has a value.
SELECT symbol, opentime, signal_name, signal, next_ret
FROM (
    FROM combined_forecast UNPIVOT (signal FOR signal_name IN (
        ema_forecast AS 'ema', breakout_forecast AS 'breakout',
        bollinger_forecast AS 'bollinger', forecast AS 'combined'
    ))
)
JOIN daily_returns USING (symbol, opentime)
