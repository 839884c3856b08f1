SELECT * EXCLUDE (age) FROM {clock_features} WHERE age = 'old'
