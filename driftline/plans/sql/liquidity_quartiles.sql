SELECT symbol, bar_count, avg_quote_volume, quartile FROM liquidity_tiers WHERE market = 'futures'
