SELECT symbol, opentime, sign(unit_forecast) * least(abs(10 * unit_forecast), 20) AS forecast FROM bollinger_bands
