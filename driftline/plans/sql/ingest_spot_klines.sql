SELECT page_id, element_index, symbol, bar_interval,
       CASE WHEN json_type(element) = 'ARRAY' THEN json_extract_string(element, '$[*]') END AS slots
FROM page_elements WHERE source = 'spot'
