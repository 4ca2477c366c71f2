WITH offered AS (SELECT DISTINCT * FROM page_bars WHERE source = 'update' AND from_end > 2)
SELECT coin_id, bar.opentime, openprice, highprice, lowprice, closeprice, volume
FROM offered bar JOIN (SELECT DISTINCT * FROM latest_bar) newest USING (symbol)
WHERE bar.opentime > newest.opentime AND NOT EXISTS (
    SELECT 1 FROM offered earlier
    WHERE earlier.symbol = bar.symbol AND earlier.opentime >= bar.opentime
      AND (earlier.fetched_at, earlier.page_id) < (bar.fetched_at, bar.page_id)
)
QUALIFY row_number() OVER (PARTITION BY coin_id, bar.opentime ORDER BY element_index) = 1
