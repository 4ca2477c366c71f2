SELECT symbol, opentime, closeprice AS close, volume, closeprice * volume AS quote_volume FROM usdt_bars
