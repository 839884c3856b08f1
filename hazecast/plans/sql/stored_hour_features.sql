SELECT * FROM {features_of points=stored_times history=stored_hours}
