SELECT unnest(range(-1, 6))::INTEGER AS aqi_numeric,
       unnest(['Unknown', 'Good', 'Moderate', 'Unhealthy for Sensitive Groups', 'Unhealthy', 'Very Unhealthy',
               'Hazardous']) AS category
