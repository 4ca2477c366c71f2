SELECT symbol, opentime, openprice, highprice, lowprice, closeprice, volume
FROM page_bars WHERE source = 'history' AND from_end > 1
QUALIFY row_number() OVER (PARTITION BY symbol, opentime ORDER BY fetched_at DESC, page_id DESC, element_index DESC) = 1
