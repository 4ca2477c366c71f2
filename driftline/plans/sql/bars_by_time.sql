SELECT symbol, bars.* EXCLUDE (coin_id) FROM bars JOIN instruments ON coin_id = id
