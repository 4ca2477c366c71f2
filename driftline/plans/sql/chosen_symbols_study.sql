SELECT symbol, annual_risk, mean_position, portfolio_volatility,
       crossover.r AS ema_r, crossover.p_value AS ema_p_value, sharpe_position, sharpe_forecast,
       crossover.total_return AS ema_return,
       channel.r AS breakout_r, channel.p_value AS breakout_p_value, channel.total_return AS breakout_return,
       buy_and_hold_return
FROM position_summary
JOIN ema_study crossover USING (symbol)
JOIN breakout_study channel USING (symbol)
LEFT JOIN (SELECT symbol, arg_max(equity, opentime) AS buy_and_hold_return FROM buy_and_hold_curve GROUP BY symbol)
    USING (symbol)
WHERE symbol IN ('KWGJHKUSDT', 'NLZCXSUSDT', 'GJNNQZUSDT', 'CTTSZPUSDC')
