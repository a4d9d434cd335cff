WITH patients AS (
    SELECT * FROM ehr_patients WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
)
SELECT id AS patient_id, first_name, last_name, gender, birthdate AS birth_date FROM patients
