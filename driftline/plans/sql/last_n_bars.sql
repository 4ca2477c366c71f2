SELECT symbol, opentime, (dense_rank() OVER (PARTITION BY symbol ORDER BY opentime DESC))::INT AS recency,
       openprice, highprice, lowprice, closeprice, volume
FROM bars_by_time WHERE opentime <= 1717200000000
QUALIFY recency <= 500
