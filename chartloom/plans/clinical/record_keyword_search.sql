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
SELECT term, patient_id, resource, count(*) OVER (PARTITION BY term, patient_id, resource) AS hits,
       line_no AS cited_line_no, event_time AS cited_time, description AS cited_description
FROM events
JOIN (VALUES ('insulin'), ('sugar'), ('1%'), ('''s syndrome')) AS terms(term)
  ON contains(translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), term)
WHERE patient_id IN (SELECT id FROM ehr_patients)
QUALIFY row_number() OVER (PARTITION BY term, patient_id, resource ORDER BY event_time DESC, line_no DESC) = 1
