SELECT code AS allergen_code, regexp_replace(reaction, '\.0$', '') AS reaction_code, count(*) AS reports,
       count(*) FILTER (severity = 'MILD') AS mild, count(*) FILTER (severity = 'MODERATE') AS moderate,
       count(*) FILTER (severity = 'SEVERE') AS severe, count(DISTINCT patient) AS patients
FROM (SELECT code, patient, reaction1 AS reaction, severity1 AS severity FROM ehr_allergies
      UNION ALL SELECT code, patient, reaction2, severity2 FROM ehr_allergies)
WHERE code IS NOT NULL AND reaction IS NOT NULL
GROUP BY ALL
