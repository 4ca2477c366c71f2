-- The latest version of every spot bar, with its values as numbers.
SELECT symbol, bar_interval, opentime,
       CASE WHEN regexp_full_match(COLUMNS('price|volume'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(COLUMNS('price|volume') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('price|volume') AS DOUBLE) END
FROM spot_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, opentime ORDER BY fetched_at DESC) = 1
