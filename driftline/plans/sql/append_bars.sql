SELECT coin_id, opentime, openprice, highprice, lowprice, closeprice, volume
FROM backfill_perp JOIN resolve_symbol_id USING (symbol) ANTI JOIN bars USING (coin_id, opentime)
WHERE coin_id IS NOT NULL
