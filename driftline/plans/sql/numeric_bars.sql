SELECT coin_id, opentime,
       CASE WHEN regexp_full_match(COLUMNS('price|volume'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(COLUMNS('price|volume') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('price|volume') AS DOUBLE) END
FROM bars
