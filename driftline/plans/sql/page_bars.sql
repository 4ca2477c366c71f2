-- The valid bars of every landed page. from_end is 1 on a page's last.
SELECT source, page_id, element_index, symbol, opentime,
       element ->> 1 AS openprice, element ->> 2 AS highprice, element ->> 3 AS lowprice,
       element ->> 4 AS closeprice, element ->> 5 AS volume,
       fetched_at, dense_rank() OVER (PARTITION BY source, page_id ORDER BY element_index DESC) AS from_end
FROM page_elements WHERE is_valid
