WITH readings AS (
    SELECT *, TRY_CAST(obs_value AS DOUBLE) AS value FROM ehr_observations
    WHERE regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?')
),
starts AS (
    SELECT patient, min(start_time) AS insulin_start FROM ehr_medications
    WHERE patient IS NOT NULL AND start_time IS NOT NULL
      AND contains(translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'insulin')
    GROUP BY ALL
),
sugar AS (SELECT * FROM readings JOIN starts USING (patient) WHERE code = '5201-6' AND epoch(obs_time) > 0),
earlier AS (
    SELECT patient, obs_time AS before_time, value AS before_value FROM sugar WHERE obs_time <= insulin_start
    QUALIFY row_number() OVER (PARTITION BY patient ORDER BY obs_time DESC, line_no DESC) = 1
),
later AS (
    SELECT patient, obs_time AS after_time, value AS after_value FROM sugar
    WHERE obs_time >= insulin_start + INTERVAL 720 HOURS
    QUALIFY row_number() OVER (PARTITION BY patient ORDER BY obs_time, line_no DESC) = 1
)
SELECT *, after_value - before_value AS value_change
FROM starts LEFT JOIN earlier USING (patient) LEFT JOIN later USING (patient)
