WITH held AS (SELECT DISTINCT patient, code FROM ehr_conditions WHERE patient IS NOT NULL AND code IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS holders FROM held)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both, a.holders AS patients_a, b.holders AS patients_b,
       count(*) * (SELECT count(DISTINCT patient) FROM held) / (a.holders * b.holders) AS lift
FROM counted AS a JOIN counted AS b ON a.patient = b.patient AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
HAVING count(*) >= 3
