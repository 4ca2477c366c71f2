SELECT symbol, opentime, close FROM align_calendar WHERE symbol = 'VOQULUSDT'
