WITH patients AS (
    SELECT * FROM ehr_patients WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
followed AS (
    SELECT code, coalesce(deathdate <= DATE '2025-12-31', false) AS died,
           IF(died, deathdate, DATE '2025-12-31') - min(start_date) AS days
    FROM ehr_conditions JOIN patients ON id = patient
    WHERE code IS NOT NULL
    GROUP BY id, code, deathdate
    HAVING days >= 0
),
steps AS (
    SELECT code, days::INT AS days_since_diagnosis,
           (SELECT count(*) FROM followed AS other WHERE other.code = own.code AND other.days >= own.days) AS at_risk,
           count(*) AS deaths
    FROM followed AS own WHERE died GROUP BY code, days
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY code ORDER BY days_since_diagnosis) AS survival FROM steps
