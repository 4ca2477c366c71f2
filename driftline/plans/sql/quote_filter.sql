SELECT * FROM instruments WHERE ends_with(symbol, 'USDT')
