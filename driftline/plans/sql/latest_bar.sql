SELECT coin_id, symbol, opentime
FROM bars JOIN high_water_marks USING (coin_id, opentime) JOIN instruments ON coin_id = id
