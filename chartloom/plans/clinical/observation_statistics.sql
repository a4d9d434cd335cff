WITH observed AS (
    SELECT *, IF(regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?'), TRY_CAST(obs_value AS DOUBLE), NULL) AS value
    FROM ehr_observations WHERE code IS NOT NULL
)
SELECT code, units, count(value) AS numeric_rows, count(*) - count(value) AS other_rows,
       count(DISTINCT patient) AS patients, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM observed
GROUP BY ALL
