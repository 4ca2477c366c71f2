SELECT opentime, list(close ORDER BY symbol) AS closes, count(close) AS close_count
FROM align_calendar GROUP BY opentime
