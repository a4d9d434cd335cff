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
folded AS (
    SELECT *, translate(trim(patient_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM source_rows
)
SELECT resource,
       CASE WHEN patient_id IS NULL THEN 'null_key'
            WHEN patient_id IN (SELECT id FROM ehr_patients) THEN 'kept'
            WHEN folded IN (SELECT folded FROM folded WHERE resource = 'patients') THEN 'near_match'
            ELSE 'unknown' END AS status,
       count(*) AS row_count, count(DISTINCT patient_id) AS distinct_keys
FROM folded
GROUP BY 1, 2
