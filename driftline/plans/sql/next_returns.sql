SELECT symbol, opentime, next_ret FROM daily_returns
