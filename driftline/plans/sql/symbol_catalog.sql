SELECT to_json(coalesce(list(symbol ORDER BY symbol), []))::VARCHAR AS symbols_json, count(*) AS symbol_count
FROM instruments
