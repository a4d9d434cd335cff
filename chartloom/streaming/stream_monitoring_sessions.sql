WITH readings AS (
    SELECT *, TRY_CAST(obs_value AS DOUBLE) AS value FROM ehr_observations
    WHERE regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?')
),
paused AS (
    SELECT *, epoch(obs_time) - lag(epoch(obs_time)) OVER (PARTITION BY patient ORDER BY obs_time, line_no) AS pause
    FROM readings WHERE code = '7103-9' AND patient IS NOT NULL AND epoch(obs_time) > 0
),
numbered AS (
    SELECT *, sum(IF(pause < 1800, 0, 1)) OVER (PARTITION BY patient ORDER BY obs_time, line_no) AS session FROM paused
)
SELECT patient, min(obs_time) AS session_start, max(obs_time) AS session_end, count(*) AS readings,
       count(*) FILTER (value > 100) AS high_readings, max(value) AS max_pulse
FROM numbered
GROUP BY patient, session
