WITH patients AS (
    SELECT * FROM ehr_patients WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
on_insulin AS (
    SELECT patient AS patient_id, max(start_time) AS last_insulin_start FROM ehr_medications
    WHERE year(start_time) < 2026
      AND contains(translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'insulin')
    GROUP BY ALL
),
tests AS (SELECT patient, obs_time FROM ehr_observations WHERE code = '5201-6' AND year(obs_time) < 2026)
SELECT patient_id, last_insulin_start,
       (SELECT max(obs_time) FROM tests WHERE patient = patient_id) AS last_test,
       (SELECT provider FROM ehr_encounters WHERE patient = patient_id AND year(start_time) < 2026
        ORDER BY start_time DESC, line_no DESC LIMIT 1) AS last_provider
FROM on_insulin
WHERE patient_id IN (SELECT id FROM patients WHERE deathdate IS NULL)
  AND NOT EXISTS (SELECT 1 FROM tests WHERE patient = patient_id AND year(obs_time) = 2025)
