SELECT symbol, snapshot_id, fetched_at,
       lag(status) OVER (PARTITION BY symbol ORDER BY fetched_at, snapshot_id) AS old_status, status AS new_status
FROM (
    SELECT symbol, snapshot_id, fetched_at, arg_max(status, entry_index) AS status
    FROM listing_entries
    WHERE market = 'futures' AND symbol != '' AND status IS NOT NULL AND kind = 'PERPETUAL'
    GROUP BY ALL
)
QUALIFY old_status IS DISTINCT FROM new_status
