SELECT * EXCLUDE (fetched_at, from_end) FROM page_bars WHERE source != 'spot'
