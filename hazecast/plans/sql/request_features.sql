SELECT * FROM {features_of points=accepted_requests history=stored_hours}
