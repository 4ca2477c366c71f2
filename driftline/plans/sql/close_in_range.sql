SELECT coin_id, opentime, (closeprice - lowprice) / nullif(highprice - lowprice, 0) AS range_position FROM numeric_bars
