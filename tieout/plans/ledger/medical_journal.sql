SELECT * EXCLUDE (benefit, carrier) FROM journals WHERE benefit = 'medical'
