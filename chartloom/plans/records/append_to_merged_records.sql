WITH source_rows(resource, patient_id, line_no, event_time) AS (
    SELECT 'allergies', patient, line_no, start_date::TIMESTAMPTZ FROM ehr_allergies
    UNION ALL SELECT 'claims_transactions', patientid, line_no, fromdate::TIMESTAMPTZ FROM ehr_claims_transactions
    UNION ALL SELECT 'conditions', patient, line_no, start_date::TIMESTAMPTZ FROM ehr_conditions
    UNION ALL SELECT 'encounters', patient, line_no, start_time::TIMESTAMPTZ FROM ehr_encounters
    UNION ALL SELECT 'immunizations', patient, line_no, given_time::TIMESTAMPTZ FROM ehr_immunizations
    UNION ALL SELECT 'medications', patient, line_no, start_time::TIMESTAMPTZ FROM ehr_medications
    UNION ALL SELECT 'observations', patient, line_no, obs_time::TIMESTAMPTZ FROM ehr_observations
    UNION ALL SELECT 'patients', id, line_no, NULL::TIMESTAMPTZ FROM ehr_patients
    UNION ALL SELECT 'payer_transitions', patient, line_no, start_date::TIMESTAMPTZ FROM ehr_payer_transitions
    UNION ALL SELECT 'procedures', patient, line_no, start_time::TIMESTAMPTZ FROM ehr_procedures
),
numbered AS (
    SELECT *, coalesce(event_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00', false) AS is_new,
           row_number() OVER (PARTITION BY patient_id, resource ORDER BY is_new, line_no) - 1 AS pos
    FROM source_rows WHERE patient_id IN (SELECT id FROM ehr_patients)
)
SELECT patient_id, pos, IF(bool_and(is_new), 'inserted', 'updated') AS action,
       max(line_no) FILTER (resource = 'allergies') AS allergies_line_no,
       max(line_no) FILTER (resource = 'claims_transactions') AS claims_transactions_line_no,
       max(line_no) FILTER (resource = 'conditions') AS conditions_line_no,
       max(line_no) FILTER (resource = 'encounters') AS encounters_line_no,
       max(line_no) FILTER (resource = 'immunizations') AS immunizations_line_no,
       max(line_no) FILTER (resource = 'medications') AS medications_line_no,
       max(line_no) FILTER (resource = 'observations') AS observations_line_no,
       max(line_no) FILTER (resource = 'patients') AS patients_line_no,
       max(line_no) FILTER (resource = 'payer_transitions') AS payer_transitions_line_no,
       max(line_no) FILTER (resource = 'procedures') AS procedures_line_no
FROM numbered
GROUP BY patient_id, pos
HAVING bool_or(is_new)
