SELECT symbol, opentime, ret FROM daily_returns
