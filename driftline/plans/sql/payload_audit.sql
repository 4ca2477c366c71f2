SELECT DISTINCT source, page_id,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN elements IS NULL THEN 'not_array'
            WHEN len(elements) = 0 THEN 'empty'
            WHEN coalesce(valid, 0) < len(elements) THEN 'bad_elements'
            ELSE 'ok' END AS outcome,
       coalesce(len(elements), 0)::INT AS element_count, coalesce(valid, 0)::INT AS valid_count
FROM landed_pages
LEFT JOIN (SELECT source, page_id, count(DISTINCT element_index) AS valid FROM page_bars GROUP BY ALL)
    USING (source, page_id)
