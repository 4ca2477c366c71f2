SELECT symbol, opentime, unit_forecast FROM bollinger_bands
