SELECT symbol FROM instruments
