SELECT * EXCLUDE (source, fetched_at, from_end) FROM page_bars WHERE source = 'history' AND from_end > 1
