SELECT * FROM $missing_counts WHERE position <= 50
