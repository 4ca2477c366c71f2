SELECT symbol, opentime, close FROM align_calendar
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY opentime)
    BETWEEN 251 AND count(*) OVER (PARTITION BY symbol) - 1
