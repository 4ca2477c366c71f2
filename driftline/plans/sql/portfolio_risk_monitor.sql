WITH numbered AS (
    SELECT symbol, opentime, coalesce(ret, 0) AS ret, dense_rank() OVER (ORDER BY opentime) AS day FROM daily_returns
), scenarios AS (
    SELECT held.opentime, count(*) AS members, sum(exposure) AS net, sum(exposure * past.ret) AS result
    FROM (
        SELECT symbol, opentime, coins * price AS exposure, unnest(range(day - 364, day + 1)) AS day
        FROM rebalance_orders JOIN numbered USING (symbol, opentime) WHERE member
    ) held
    JOIN numbered past USING (symbol, day)
    GROUP BY held.opentime, day
)
SELECT opentime, max(members) AS member_count, max(net) AS net_exposure, count(*)::INT AS scenario_count,
       stddev_samp(result) * sqrt(365) / 100000 AS annual_risk, annual_risk > 0.2 AS over_target,
       -min(result) AS worst_loss
FROM scenarios GROUP BY opentime
