SELECT symbol, opentime, position_ret FROM forecast_position
