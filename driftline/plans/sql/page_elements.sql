-- Every element of every landed page, with its integer time and whether it is a valid bar.
SELECT *,
       CASE WHEN json_type(element, '$[0]') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(element, '$[0]') AS BIGINT) END AS opentime,
       opentime IS NOT NULL
           AND len(list_filter(json_type(element, '$[*]')[2:6], lambda type: type = 'VARCHAR')) = 5 AS is_valid
FROM (
    SELECT source, page_id, symbol, bar_interval, fetched_at, len(elements) AS element_count,
           unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS element_index
    FROM landed_pages
)
