SELECT id AS coin_id, symbol, epoch_ms(opentime)::DATE AS newest_date,
       (max(newest_date) OVER () - newest_date)::INT AS days_behind, status
FROM instruments
LEFT JOIN high_water_marks marks ON marks.coin_id = id
LEFT JOIN (SELECT symbol, last(new_status ORDER BY fetched_at, snapshot_id) AS status FROM listing_changes GROUP BY ALL)
    USING (symbol)
QUALIFY days_behind IS DISTINCT FROM 0
