WITH RECURSIVE kept AS (
    SELECT symbol, end_time, start
    FROM history_pages
    JOIN (SELECT page_id, arg_min(opentime, element_index) AS start FROM ingest_perp_klines GROUP BY ALL)
        USING (page_id)
    WHERE start <= end_time
    QUALIFY row_number() OVER (PARTITION BY symbol, end_time ORDER BY fetched_at DESC, page_id DESC) = 1
), walk AS (
    SELECT symbol, 0::BIGINT AS visited, max(end_time) AS wanted FROM history_pages GROUP BY symbol
    UNION ALL
    SELECT symbol, visited + 1, nullif(start, end_time) FROM walk JOIN kept USING (symbol) WHERE end_time = wanted
)
SELECT symbol, visited AS page_count, wanted IS NULL AS complete, wanted AS resume_end_time
FROM walk QUALIFY visited = max(visited) OVER (PARTITION BY symbol)
