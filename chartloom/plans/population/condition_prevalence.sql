WITH patients AS (
    SELECT * FROM ehr_patients WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
alive AS (
    SELECT id, coalesce(upper(gender), 'unknown') AS sex, year(age(DATE '2025-07-01', birthdate)) AS years,
           CASE WHEN years >= 65 THEN '65+' WHEN years >= 45 THEN '45-64' WHEN years >= 18 THEN '18-44'
                ELSE '0-17' END AS age_band,
           count(*) OVER (PARTITION BY sex, age_band) AS population
    FROM patients
    WHERE birthdate <= DATE '2025-07-01' AND (deathdate IS NULL OR deathdate > DATE '2025-07-01')
)
SELECT code, sex AS gender, age_band, count(DISTINCT id) AS patients, population,
       count(DISTINCT id) / population AS prevalence
FROM alive JOIN ehr_conditions ON patient = id
WHERE code IS NOT NULL AND start_date <= DATE '2025-07-01' AND (stop_date IS NULL OR stop_date > DATE '2025-07-01')
GROUP BY code, sex, age_band, population
