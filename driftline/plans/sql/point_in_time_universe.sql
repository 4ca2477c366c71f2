SELECT symbol, opentime, bar_count AS history_rows, avg_quote_volume, quartile
FROM liquidity_tiers WHERE market = 'so_far'
