WITH readings AS (
    SELECT *, TRY_CAST(obs_value AS DOUBLE) AS value FROM ehr_observations
    WHERE regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?')
),
series AS (
    SELECT patient, code, units, count(*) AS readings,
           first(value ORDER BY obs_time, line_no) AS first_reading,
           last(value ORDER BY obs_time, line_no) AS last_reading,
           regr_slope(value, epoch(obs_time) / 86400 / 365.25) AS slope
    FROM readings
    WHERE patient IS NOT NULL AND code IS NOT NULL AND units IS NOT NULL AND epoch(obs_time) > 0
    GROUP BY ALL
    HAVING count(*) >= 3 AND epoch(max(obs_time)) - epoch(min(obs_time)) >= 365 * 86400
)
SELECT * EXCLUDE slope, IF(abs(slope) < 1e-6, 0, slope) AS slope_per_year FROM series
