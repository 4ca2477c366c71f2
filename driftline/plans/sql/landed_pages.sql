-- The pages of all three sources, each delivery on its own row, with their elements if they hold an array.
SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document
    FROM (
        SELECT 'history' AS source, * FROM history_pages
        UNION ALL BY NAME SELECT 'update' AS source, * FROM update_pages
        UNION ALL BY NAME SELECT 'spot' AS source, * FROM spot_pages
    )
)
