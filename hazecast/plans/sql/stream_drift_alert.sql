SELECT * FROM {drift_alert}
