WITH candidates AS (
    SELECT * FROM (
        SELECT symbol, bars.* EXCLUDE (coin_id), 'stored' AS source FROM bars JOIN instruments ON coin_id = id
        UNION ALL BY NAME
        SELECT *, 'fetched' AS source FROM backfill_perp
    )
    JOIN (SELECT symbol, min(id) AS coin_id FROM instruments GROUP BY symbol) USING (symbol)
), parsed AS (
    SELECT *, [openprice, highprice, lowprice, closeprice, volume] AS texts,
           [TRY_CAST(text AS DOUBLE) FOR text IN texts
            IF regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(TRY_CAST(text AS DOUBLE))] AS n
    FROM candidates
)
SELECT coin_id, day AS opentime, openprice, highprice, lowprice, closeprice, volume, source
FROM (SELECT *, opentime - (opentime % 86400000 + 86400000) % 86400000 AS day FROM parsed)
WHERE len(n) = 5 AND n[3] > 0 AND n[5] >= 0 AND n[1] BETWEEN n[3] AND n[2] AND n[4] BETWEEN n[3] AND n[2]
QUALIFY row_number() OVER (PARTITION BY coin_id, day ORDER BY source, n[5] DESC, texts DESC) = 1
