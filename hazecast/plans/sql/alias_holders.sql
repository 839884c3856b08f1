SELECT * FROM model_versions WHERE alias IN ('champion', 'challenger')
QUALIFY row_number() OVER (PARTITION BY city_id, alias ORDER BY version::HUGEINT DESC) = 1
