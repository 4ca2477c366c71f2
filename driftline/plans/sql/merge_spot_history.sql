SELECT * EXCLUDE (is_new)
FROM (
    SELECT *, false AS is_new FROM spot_bars
    UNION ALL
    SELECT symbol, bar_interval, opentime, slots[2], slots[3], slots[4], slots[5], slots[6], fetched_at, true
    FROM backfill_spot SEMI JOIN active_spot_pairs USING (symbol)
)
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, opentime ORDER BY fetched_at DESC, is_new DESC) = 1
