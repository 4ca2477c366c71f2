SELECT DISTINCT coin_id, opentime, field_name, stored_text, fetched_text
FROM (FROM bars UNPIVOT (stored_text FOR field_name IN (openprice, highprice, lowprice, closeprice, volume)))
JOIN instruments ON coin_id = id
JOIN (FROM backfill_perp UNPIVOT (fetched_text FOR field_name IN (openprice, highprice, lowprice, closeprice, volume)))
    USING (symbol, opentime, field_name)
WHERE stored_text != fetched_text
