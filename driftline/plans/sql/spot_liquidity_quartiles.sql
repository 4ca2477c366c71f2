SELECT symbol, bar_interval, bar_count, avg_quote_volume, quartile FROM liquidity_tiers WHERE market = 'spot'
