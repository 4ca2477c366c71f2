SELECT coin_id, max(opentime) AS opentime FROM bars WHERE coin_id IS NOT NULL GROUP BY coin_id
