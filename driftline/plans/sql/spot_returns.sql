SELECT symbol, bar_interval, opentime, closeprice AS close,
       closeprice / nullif(lag(closeprice) OVER series, 0) - 1 AS ret,
       lead(closeprice) OVER series / nullif(closeprice, 0) - 1 AS next_ret
FROM latest_spot_bars WHERE closeprice IS NOT NULL
WINDOW series AS (PARTITION BY symbol, bar_interval ORDER BY opentime)
