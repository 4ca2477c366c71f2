SELECT snapshot_id, entry_index, symbol FROM listing_entries
WHERE market = 'futures' AND symbol != '' AND status = 'TRADING' AND kind = 'PERPETUAL'
