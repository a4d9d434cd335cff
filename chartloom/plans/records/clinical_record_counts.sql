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
),
heights AS (
    SELECT patient_id, max(n) AS total_records
    FROM (SELECT patient_id, resource, count(*) AS n FROM source_rows GROUP BY ALL)
    WHERE patient_id IN (SELECT id FROM ehr_patients)
    GROUP BY ALL
)
SELECT patient_id, total_records,
       (SELECT count(DISTINCT description) FROM ehr_medications WHERE patient = patient_id) AS unique_medications,
       (SELECT count(DISTINCT description) FROM ehr_conditions WHERE patient = patient_id) AS unique_conditions
FROM heights
