SELECT coin_id, symbol, day + 1 AS first_missing,
       lead(day) OVER (PARTITION BY coin_id ORDER BY day) - 1 AS last_missing,
       (last_missing - day)::INT AS missing_days
FROM (SELECT DISTINCT coin_id, symbol, epoch_ms(opentime)::DATE AS day FROM bars JOIN instruments ON coin_id = id)
QUALIFY missing_days > 0
