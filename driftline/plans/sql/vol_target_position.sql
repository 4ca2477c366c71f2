SELECT symbol, opentime, annual_risk, 100000 * 0.2 / nullif(close * annual_risk, 0) AS coins,
       coins * ret AS position_ret
FROM daily_returns JOIN annualized_risk USING (symbol)
