WITH events(resource, patient_id, line_no, event_time, code, description) AS (
    SELECT 'allergies', patient, line_no, start_date::TIMESTAMPTZ, code, description FROM ehr_allergies
    UNION ALL SELECT 'conditions', patient, line_no, start_date::TIMESTAMPTZ, code, description FROM ehr_conditions
    UNION ALL SELECT 'encounters', patient, line_no, start_time::TIMESTAMPTZ, code, description FROM ehr_encounters
    UNION ALL SELECT 'immunizations', patient, line_no, given_time::TIMESTAMPTZ, code, description
              FROM ehr_immunizations
    UNION ALL SELECT 'medications', patient, line_no, start_time::TIMESTAMPTZ, code, description FROM ehr_medications
    UNION ALL SELECT 'observations', patient, line_no, obs_time::TIMESTAMPTZ, code, description FROM ehr_observations
    UNION ALL SELECT 'procedures', patient, line_no, start_time::TIMESTAMPTZ, code, description FROM ehr_procedures
)
SELECT patient_id, row_number() OVER in_time AS event_no, event_time, resource, line_no, code,
       (epoch(event_time) - epoch(lag(event_time) OVER in_time))::BIGINT AS seconds_since_previous
FROM events
WHERE patient_id IN (SELECT id FROM ehr_patients) AND epoch(event_time) <> 0
WINDOW in_time AS (PARTITION BY patient_id ORDER BY event_time, resource, line_no)
