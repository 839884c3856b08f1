SELECT * EXCLUDE (version) FROM {hour_versions} QUALIFY version = max(version) OVER (PARTITION BY city_id, ts)
