SELECT symbol, opentime, forecast, decile FROM crossover_deciles WHERE NOT pooled
