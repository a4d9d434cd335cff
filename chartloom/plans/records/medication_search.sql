SELECT line_no, patient AS patient_id, row_number() OVER (PARTITION BY patient ORDER BY line_no) - 1 AS pos,
       code, description, start_time, stop_time, reasondescription
FROM ehr_medications
WHERE patient IN (SELECT id FROM ehr_patients)
QUALIFY contains(translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'insulin')
