SELECT symbol, signal_name, count(*) AS day_count, regr_intercept(next_ret, signal) AS intercept,
       regr_slope(next_ret, signal) AS slope,
       CASE WHEN min(next_ret) < max(next_ret) THEN regr_r2(next_ret, signal) END AS r_squared
FROM signal_days WHERE next_ret IS NOT NULL AND signal_name != 'combined'
GROUP BY symbol, signal_name HAVING count(*) >= 3 AND min(signal) < max(signal)
