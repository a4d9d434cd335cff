WITH periods(resource, patient, line_no, code, description, began, ended) AS (
    SELECT 'medications', patient, line_no, code, description, start_time, stop_time FROM ehr_medications
    UNION ALL SELECT 'allergies', patient, line_no, code, description, start_date, stop_date FROM ehr_allergies
    UNION ALL SELECT 'conditions', patient, line_no, code, description, start_date, stop_date FROM ehr_conditions
),
patients AS (
    SELECT * FROM ehr_patients WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
)
SELECT patient AS patient_id, resource, code, first(description ORDER BY line_no DESC) AS description,
       min(began) AS active_since, count(*) AS active_rows
FROM periods
WHERE patient IN (SELECT id FROM patients WHERE deathdate IS NULL OR deathdate > DATE '2025-07-01')
  AND code IS NOT NULL AND began <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND (ended IS NULL OR ended > TIMESTAMPTZ '2025-07-01 00:00:00+00')
GROUP BY 1, 2, 3
