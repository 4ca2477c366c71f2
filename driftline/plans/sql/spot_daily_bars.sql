SELECT symbol, bar_interval, epoch_ms(opentime)::DATE AS bar_date, arg_min(openprice, opentime) AS open,
       max(highprice) AS high, min(lowprice) AS low, arg_max(closeprice, opentime) AS close, sum(volume) AS volume,
       count(*) AS bar_count
FROM latest_spot_bars WHERE openprice + highprice + lowprice + closeprice + volume IS NOT NULL
GROUP BY ALL
