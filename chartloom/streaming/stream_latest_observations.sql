SELECT patient, code, obs_time, obs_value, units, line_no
FROM ehr_observations
WHERE patient IS NOT NULL AND code IS NOT NULL AND obs_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient, code ORDER BY obs_time DESC, line_no DESC) = 1
