SELECT * FROM spot_daily_bars
