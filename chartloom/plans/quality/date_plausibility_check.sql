WITH periods(resource, line_no, patient, began, ended) AS (
    SELECT 'allergies', line_no, patient, start_date::TIMESTAMPTZ, stop_date::TIMESTAMPTZ FROM ehr_allergies
    UNION ALL SELECT 'conditions', line_no, patient, start_date::TIMESTAMPTZ, stop_date::TIMESTAMPTZ FROM ehr_conditions
    UNION ALL SELECT 'encounters', line_no, patient, start_time::TIMESTAMPTZ, stop_time::TIMESTAMPTZ FROM ehr_encounters
    UNION ALL SELECT 'immunizations', line_no, patient, given_time::TIMESTAMPTZ, NULL::TIMESTAMPTZ
              FROM ehr_immunizations
    UNION ALL SELECT 'medications', line_no, patient, start_time::TIMESTAMPTZ, stop_time::TIMESTAMPTZ
              FROM ehr_medications
    UNION ALL SELECT 'observations', line_no, patient, obs_time::TIMESTAMPTZ, NULL::TIMESTAMPTZ FROM ehr_observations
    UNION ALL SELECT 'procedures', line_no, patient, start_time::TIMESTAMPTZ, stop_time::TIMESTAMPTZ FROM ehr_procedures
),
patients AS (
    SELECT * FROM ehr_patients WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
checked AS (
    SELECT resource, periods.line_no, patient,
           epoch(began) = 0 OR epoch(ended) = 0 AS placeholder,
           epoch(began) <> 0 AND epoch(ended) <> 0 AND ended < began AS stop_before_start,
           epoch(began) <> 0 AND began::DATE < birthdate AS before_birth,
           epoch(began) <> 0 AND began::DATE > deathdate AS after_death
    FROM periods LEFT JOIN patients ON id = patient
)
SELECT resource, line_no, problem, patient
FROM checked UNPIVOT (applies FOR problem IN (placeholder, stop_before_start, before_birth, after_death))
WHERE applies
