WITH readings AS (
    SELECT *, TRY_CAST(obs_value AS DOUBLE) AS value FROM ehr_observations
    WHERE regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?')
)
SELECT encounter,
       first(value ORDER BY obs_time DESC, line_no DESC) FILTER (code = '7101-4') AS height_cm,
       first(value * IF(units = 'lb', 0.45359237, 1) ORDER BY obs_time DESC, line_no DESC)
           FILTER (code = '7102-2') AS weight_kg,
       first(value ORDER BY obs_time DESC, line_no DESC) FILTER (code = '7103-9') AS pulse,
       first(value ORDER BY obs_time DESC, line_no DESC) FILTER (code = '7104-8') AS upper_pressure,
       first(value ORDER BY obs_time DESC, line_no DESC) FILTER (code = '7105-5') AS lower_pressure,
       IF(height_cm > 0, weight_kg / (height_cm / 100) ** 2, NULL) AS bmi
FROM readings
WHERE encounter IS NOT NULL
  AND (code = '7101-4' AND units = 'cm' OR code = '7102-2' AND units IN ('kg', 'lb')
       OR code IN ('7103-9', '7104-8', '7105-5'))
GROUP BY encounter
