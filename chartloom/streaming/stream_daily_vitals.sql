WITH readings AS (
    SELECT *, TRY_CAST(obs_value AS DOUBLE) AS value FROM ehr_observations
    WHERE regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?')
)
SELECT patient, code, units, obs_time::DATE AS obs_date, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM readings
WHERE category = 'vital-signs' AND patient IS NOT NULL AND code IS NOT NULL AND units IS NOT NULL
  AND epoch(obs_time) > 0
GROUP BY ALL
