SELECT coin_id, opentime, make_timestamp(opentime // 1000 * 1000000) AS opened_at FROM bars
