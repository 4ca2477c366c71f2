SELECT symbol, opentime, unit_forecast FROM breakout
