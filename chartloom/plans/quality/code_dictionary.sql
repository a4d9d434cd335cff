WITH events(resource, patient_id, line_no, event_time, code, description) AS (
    SELECT 'allergies', patient, line_no, start_date::TIMESTAMPTZ, code, description FROM ehr_allergies
    UNION ALL SELECT 'conditions', patient, line_no, start_date::TIMESTAMPTZ, code, description FROM ehr_conditions
    UNION ALL SELECT 'encounters', patient, line_no, start_time::TIMESTAMPTZ, code, description FROM ehr_encounters
    UNION ALL SELECT 'immunizations', patient, line_no, given_time::TIMESTAMPTZ, code, description
              FROM ehr_immunizations
    UNION ALL SELECT 'medications', patient, line_no, start_time::TIMESTAMPTZ, code, description FROM ehr_medications
    UNION ALL SELECT 'observations', patient, line_no, obs_time::TIMESTAMPTZ, code, description FROM ehr_observations
    UNION ALL SELECT 'procedures', patient, line_no, start_time::TIMESTAMPTZ, code, description FROM ehr_procedures
),
coded AS (
    SELECT resource, regexp_replace(code, '\.0$', '') AS bare_code, patient_id, description,
           count(description) OVER (PARTITION BY resource, bare_code, description) AS uses
    FROM events WHERE code IS NOT NULL
)
SELECT resource, bare_code AS code, first(description ORDER BY uses DESC, description) AS description,
       count(DISTINCT description) AS spellings, count(*) AS row_count, count(DISTINCT patient_id) AS patients
FROM coded
GROUP BY 1, 2
