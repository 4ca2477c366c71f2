SELECT symbol, opentime, forecast / 10 * next_ret AS pnl FROM ema_cross JOIN daily_returns USING (symbol, opentime)
