-- Every stored bar of the USDT futures as numbers, at its whole second.
SELECT symbol, make_timestamp(opentime // 1000 * 1000000) AS opentime, highprice, lowprice, closeprice, volume,
       coin_id IN (SELECT coin_id FROM history_counts) AS has_history
FROM numeric_bars JOIN quote_filter ON coin_id = id
