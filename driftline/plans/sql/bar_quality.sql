SELECT coin_id, opentime,
       CASE WHEN openprice + highprice + lowprice + closeprice + volume IS NULL THEN 'unreadable'
            WHEN least(openprice, highprice, lowprice, closeprice) <= 0 OR volume < 0 THEN 'bad_sign'
            WHEN openprice NOT BETWEEN lowprice AND highprice THEN 'bad_range'
            WHEN closeprice NOT BETWEEN lowprice AND highprice THEN 'bad_range'
            WHEN opentime % 86400000 != 0 THEN 'off_midnight' END AS reason
FROM numeric_bars WHERE reason IS NOT NULL
