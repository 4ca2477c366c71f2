SELECT 'missing_table' AS rule_name, true AS declared, 0::BIGINT AS violations
UNION ALL SELECT 'null_id', true, count(*) FROM instruments WHERE id IS NULL
UNION ALL SELECT 'null_symbol', true, count(*) FROM instruments WHERE symbol IS NULL
UNION ALL SELECT 'repeated_id', true, count(id) FROM (SELECT id FROM instruments GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'null_bar_value', true, count(*) FROM bars
          WHERE opentime || openprice || highprice || lowprice || closeprice || volume IS NULL
UNION ALL SELECT 'unknown_coin', true, count(coin_id) FROM bars ANTI JOIN instruments ON coin_id = id
UNION ALL SELECT 'repeated_symbol', false, count(symbol)
          FROM (SELECT symbol FROM instruments GROUP BY symbol HAVING count(*) > 1)
UNION ALL SELECT 'repeated_bar', false, count(*) FROM duplicate_bars
