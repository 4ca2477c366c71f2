-- The crossover without look-ahead on series that skip their gaps: every spot series, and the USDT futures.
WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY is_spot, symbol, bar_interval) AS series,
           row_number() OVER earlier AS place, first_value(close) OVER earlier AS base
    FROM (
        SELECT true AS is_spot, symbol, bar_interval, opentime, close FROM spot_returns
        UNION ALL SELECT false, symbol, '', epoch_ms(opentime), close FROM load_closes WHERE close IS NOT NULL
    )
    WINDOW earlier AS (PARTITION BY is_spot, symbol, bar_interval ORDER BY opentime)
), steps AS (
    SELECT series, place, close, base + avg(close - base) OVER (PARTITION BY series ORDER BY place) AS mean
    FROM numbered
), walk AS (
    SELECT series, place, NULL::DOUBLE AS ema_fast, NULL::DOUBLE AS ema_slow FROM steps WHERE place = 1
    UNION ALL
    SELECT series, steps.place,
           CASE WHEN steps.place = 8 THEN mean ELSE ema_fast + (close - ema_fast) * 2 / 9 END,
           CASE WHEN steps.place = 64 THEN mean ELSE ema_slow + (close - ema_slow) * 2 / 65 END
    FROM walk JOIN steps USING (series) WHERE steps.place = walk.place + 1
)
SELECT is_spot, symbol, bar_interval, opentime, place, ema_fast, ema_slow, ema_fast - ema_slow AS raw,
       10 * raw / nullif(avg(abs(raw)) OVER (PARTITION BY series ORDER BY place), 0) AS scaled,
       sign(scaled) * least(abs(scaled), 20) AS forecast
FROM numbered JOIN walk USING (series, place)
