-- The last entry of each name in each run's params.
SELECT run_id, entry.name, entry.value
FROM (SELECT run_id, unnest(params) AS entry, generate_subscripts(params, 1) AS place FROM training_runs)
QUALIFY place = max(place) OVER (PARTITION BY run_id, entry.name)
