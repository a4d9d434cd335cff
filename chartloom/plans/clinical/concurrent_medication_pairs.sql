WITH prescriptions AS (
    SELECT patient, code, start_time, coalesce(stop_time, 'infinity') AS until
    FROM ehr_medications WHERE start_time < until
)
SELECT a.code AS code_a, b.code AS code_b, count(DISTINCT a.patient) AS patients,
       min(greatest(a.start_time, b.start_time)) AS first_overlap
FROM prescriptions AS a
JOIN prescriptions AS b ON a.patient = b.patient AND a.code < b.code
WHERE a.start_time < b.until AND b.start_time < a.until
GROUP BY ALL
