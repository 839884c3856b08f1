-- The last entry of each name in each run's metrics.
SELECT run_id, entry.name, if(isnan(entry.value), NULL, entry.value) AS value
FROM (SELECT run_id, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS place FROM training_runs)
QUALIFY place = max(place) OVER (PARTITION BY run_id, entry.name)
