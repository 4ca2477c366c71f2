SELECT symbol, opentime, close, bar.symbol IS NOT NULL AS has_bar
FROM (
    SELECT symbol, unnest((SELECT list(DISTINCT opentime) FROM load_closes)) AS opentime
    FROM (SELECT DISTINCT symbol FROM load_closes)
)
LEFT JOIN load_closes bar USING (symbol, opentime)
