SELECT symbol, opentime, position_ret FROM vol_target_position
