SELECT m.line_no, m.patient, m.code, m.start_time, count(*) AS allergy_rows, min(a.start_date) AS known_since,
       CASE WHEN bool_or('SEVERE' IN (severity1, severity2)) THEN 'SEVERE'
            WHEN bool_or('MODERATE' IN (severity1, severity2)) THEN 'MODERATE'
            WHEN bool_or('MILD' IN (severity1, severity2)) THEN 'MILD' END AS worst_severity
FROM ehr_medications AS m
JOIN ehr_allergies AS a ON a.patient = m.patient AND a.code = m.code
WHERE a.category = 'medication' AND m.start_time::DATE >= a.start_date
  AND (a.stop_date IS NULL OR m.start_time::DATE <= a.stop_date)
GROUP BY ALL
