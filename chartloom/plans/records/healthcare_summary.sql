WITH patients AS (
    SELECT * FROM ehr_patients WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
)
SELECT id AS patient_id, healthcare_expenses AS total_expenses, healthcare_coverage AS coverage,
       (SELECT count(DISTINCT code) FROM ehr_procedures WHERE patient = id) AS total_procedures
FROM patients
