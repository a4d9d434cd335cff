SELECT patient AS patient_id, count(*) AS prescriptions,
       min(start_time) AS first_prescribed, max(start_time) AS last_prescribed
FROM ehr_medications
WHERE translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%insulin%'
  AND patient IN (SELECT id FROM ehr_patients)
GROUP BY ALL
