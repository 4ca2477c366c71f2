SELECT *, leverage * unscaled_ret AS portfolio_ret, sum(portfolio_ret) OVER (ORDER BY opentime) AS equity
FROM (
    SELECT opentime, count(*) AS symbol_count, avg(forecast / 10 * 0.2 / annual_risk * next_ret) AS unscaled_ret,
           0.2 / nullif(stddev_samp(unscaled_ret) OVER () * sqrt(365), 0) AS leverage
    FROM combined_forecast JOIN daily_returns USING (symbol, opentime) JOIN annualized_risk USING (symbol)
    WHERE forecast IS NOT NULL AND next_ret IS NOT NULL AND annual_risk > 0
    GROUP BY opentime
)
