SELECT symbol, bar_interval, opentime, json_extract_string(element, '$[*]') AS slots, fetched_at
FROM page_elements WHERE source = 'spot' AND element_index < element_count - 1 AND opentime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_interval, opentime ORDER BY fetched_at DESC, page_id DESC, element_index DESC
) = 1
