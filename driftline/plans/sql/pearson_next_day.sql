SELECT * EXCLUDE (study) FROM correlation_tests WHERE study = 'next_day'
