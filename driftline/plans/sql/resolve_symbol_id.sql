SELECT symbol, min(id) AS coin_id FROM history_pages LEFT JOIN instruments USING (symbol) GROUP BY symbol
