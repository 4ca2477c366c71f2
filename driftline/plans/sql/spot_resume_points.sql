WITH RECURSIVE kept AS (
    SELECT symbol, bar_interval, end_time, CASE WHEN len(elements) = 1000 THEN opentime END AS start
    FROM landed_pages
    LEFT JOIN (SELECT source, page_id, opentime FROM page_elements WHERE element_index = 0) USING (source, page_id)
    WHERE source = 'spot' AND (len(elements) != 1000 OR opentime < end_time)
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, end_time ORDER BY fetched_at DESC, page_id DESC) = 1
), walk AS (
    SELECT symbol, bar_interval, 0::BIGINT AS visited, max(end_time) AS wanted
    FROM spot_pages GROUP BY symbol, bar_interval
    UNION ALL
    SELECT symbol, bar_interval, visited + 1, start
    FROM walk JOIN kept USING (symbol, bar_interval) WHERE end_time = wanted
)
SELECT symbol, bar_interval, visited AS page_count, wanted IS NULL AS complete, wanted AS resume_end_time
FROM walk QUALIFY visited = max(visited) OVER (PARTITION BY symbol, bar_interval)
