SELECT snapshot_id, entry_index, symbol, base_asset, quote_asset FROM listing_entries
WHERE market = 'spot' AND status = 'TRADING'
