SELECT * FROM {features_of points=batch_times history=master_upsert_by_column}
