SELECT city_id, version, run_id, alias AS alias_before,
       CASE WHEN promoted AND version = new_version THEN 'champion'
            WHEN decision = 'improved' AND version = champion_version THEN 'challenger'
            WHEN decision = 'improved' AND alias IN ('champion', 'challenger') THEN NULL
            ELSE alias END AS alias_after
FROM model_versions JOIN {promote_champion} USING (city_id)
