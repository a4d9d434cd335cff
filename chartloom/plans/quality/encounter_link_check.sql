WITH links(resource, line_no, link, owner) AS (
    SELECT 'allergies', line_no, encounter, patient FROM ehr_allergies
    UNION ALL SELECT 'claims_transactions', line_no, appointmentid, patientid FROM ehr_claims_transactions
    UNION ALL SELECT 'conditions', line_no, encounter, patient FROM ehr_conditions
    UNION ALL SELECT 'immunizations', line_no, encounter, patient FROM ehr_immunizations
    UNION ALL SELECT 'medications', line_no, encounter, patient FROM ehr_medications
    UNION ALL SELECT 'observations', line_no, encounter, patient FROM ehr_observations
    UNION ALL SELECT 'procedures', line_no, encounter, patient FROM ehr_procedures
)
SELECT resource,
       CASE WHEN link IS NULL THEN 'no_link'
            WHEN NOT EXISTS (SELECT 1 FROM ehr_encounters WHERE id = link) THEN 'unknown_encounter'
            WHEN EXISTS (SELECT 1 FROM ehr_encounters WHERE id = link AND patient = owner) THEN 'linked'
            ELSE 'patient_mismatch' END AS status,
       count(*) AS row_count, min(line_no) AS first_line_no
FROM links
GROUP BY 1, 2
