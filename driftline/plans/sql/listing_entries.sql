-- Every entry of every landed listing, with its string members.
SELECT market, snapshot_id, fetched_at, entry_index,
       texts[1] AS symbol, texts[2] AS status, texts[3] AS kind, texts[4] AS base_asset, texts[5] AS quote_asset
FROM (
    SELECT *, list_transform(
        ['$.symbol', '$.status', '$.contractType', '$.baseAsset', '$.quoteAsset'],
        lambda path: CASE WHEN json_type(entry, path) = 'VARCHAR' THEN json_extract_string(entry, path) END
    ) AS texts
    FROM (
        SELECT market, snapshot_id, fetched_at,
               unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS entry_index
        FROM (
            SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.symbols[*]') AS entries
            FROM (SELECT 'futures' AS market, * FROM futures_info UNION ALL SELECT 'spot', * FROM spot_info)
        )
    )
)
