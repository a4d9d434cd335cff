WITH source_rows(resource, patient_id, line_no) AS (
    SELECT 'allergies', patient, line_no FROM ehr_allergies
    UNION ALL SELECT 'claims_transactions', patientid, line_no FROM ehr_claims_transactions
    UNION ALL SELECT 'conditions', patient, line_no FROM ehr_conditions
    UNION ALL SELECT 'encounters', patient, line_no FROM ehr_encounters
    UNION ALL SELECT 'immunizations', patient, line_no FROM ehr_immunizations
    UNION ALL SELECT 'medications', patient, line_no FROM ehr_medications
    UNION ALL SELECT 'observations', patient, line_no FROM ehr_observations
    UNION ALL SELECT 'patients', id, line_no FROM ehr_patients
    UNION ALL SELECT 'payer_transitions', patient, line_no FROM ehr_payer_transitions
    UNION ALL SELECT 'procedures', patient, line_no FROM ehr_procedures
)
SELECT patient_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM source_rows
WHERE patient_id IS NOT NULL
GROUP BY patient_id
QUALIFY approx_rows * 1000 >= total_rows
