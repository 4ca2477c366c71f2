SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal,
       unnest(types) AS data_type, row_count, row_count - unnest(filled) AS null_count
FROM (
    SELECT 'instruments' AS table_name, ['id', 'symbol'] AS names, ['bigint', 'string'] AS types,
           count(*) AS row_count, [count(id), count(symbol)] AS filled
    FROM instruments
    UNION ALL
    SELECT 'bars', ['coin_id', 'opentime', 'openprice', 'highprice', 'lowprice', 'closeprice', 'volume'],
           ['bigint', 'bigint', 'string', 'string', 'string', 'string', 'string'], count(*),
           [count(coin_id), count(opentime), count(openprice), count(highprice), count(lowprice),
            count(closeprice), count(volume)]
    FROM bars
)
