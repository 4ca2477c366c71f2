SELECT coin_id, count(*) AS row_count FROM bars WHERE coin_id IS NOT NULL GROUP BY coin_id HAVING count(*) >= 365
