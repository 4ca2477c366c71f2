SELECT symbol, bar_interval, opentime,
       dense_rank() OVER (PARTITION BY symbol, bar_interval ORDER BY opentime DESC)::INT AS recency,
       openprice, highprice, lowprice, closeprice, volume, fetched_at
FROM spot_bars WHERE opentime <= 1719792000000
QUALIFY recency <= 1000 AND row_number() OVER (PARTITION BY symbol, bar_interval, opentime ORDER BY fetched_at DESC) = 1
