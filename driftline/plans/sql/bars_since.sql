SELECT coin_id, polled.opentime, openprice, highprice, lowprice, closeprice, volume
FROM page_bars polled JOIN (SELECT DISTINCT * FROM latest_bar) newest USING (symbol)
WHERE source = 'update' AND polled.opentime >= newest.opentime
