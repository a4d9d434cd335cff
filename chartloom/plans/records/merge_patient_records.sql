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
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id, resource ORDER BY line_no) - 1 AS pos
    FROM source_rows WHERE patient_id IN (SELECT id FROM ehr_patients)
),
merged AS (
    SELECT patient_id, pos,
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
    FROM numbered GROUP BY ALL
)
SELECT merged.*,
       ehr_patients.last_name AS patients_last_name,
       ehr_conditions.description AS conditions_description,
       ehr_medications.description AS medications_description,
       ehr_procedures.code AS procedures_code,
       ehr_encounters.id AS encounters_id,
       ehr_encounters.start_time AS encounters_start_time,
       ehr_observations.obs_value AS observations_obs_value,
       ehr_claims_transactions.amount AS claims_transactions_amount
FROM merged
LEFT JOIN ehr_patients ON ehr_patients.line_no = patients_line_no
LEFT JOIN ehr_conditions ON ehr_conditions.line_no = conditions_line_no
LEFT JOIN ehr_medications ON ehr_medications.line_no = medications_line_no
LEFT JOIN ehr_procedures ON ehr_procedures.line_no = procedures_line_no
LEFT JOIN ehr_encounters ON ehr_encounters.line_no = encounters_line_no
LEFT JOIN ehr_observations ON ehr_observations.line_no = observations_line_no
LEFT JOIN ehr_claims_transactions ON ehr_claims_transactions.line_no = claims_transactions_line_no
