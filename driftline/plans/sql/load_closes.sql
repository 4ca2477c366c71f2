SELECT symbol, opentime, max(closeprice) AS close FROM usdt_bars GROUP BY ALL
