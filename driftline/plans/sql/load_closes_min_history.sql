SELECT symbol, opentime, max(closeprice) AS close FROM usdt_bars WHERE has_history GROUP BY ALL
