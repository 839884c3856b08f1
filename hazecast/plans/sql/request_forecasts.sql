SELECT * EXCLUDE (alias) FROM {forecasts_of features=request_features} WHERE alias = 'champion'
