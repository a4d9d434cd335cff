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
held AS (
    SELECT patient_id, list_sort(list(DISTINCT resource)) AS held, count(*) AS source_rows
    FROM source_rows WHERE patient_id IN (SELECT id FROM ehr_patients) GROUP BY ALL
)
SELECT patient_id, array_to_string(held, ',') AS resources, source_rows,
       list_has_all(held, ['medications', 'conditions']) AS answers_record_count,
       list_has_all(held, ['procedures']) AS answers_healthcare_summary,
       list_has_all(held, ['medications', 'procedures', 'encounters']) AS answers_utilization,
       answers_record_count AND answers_healthcare_summary AS passes_audit
FROM held
