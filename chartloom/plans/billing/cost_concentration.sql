WITH patients AS (
    SELECT * FROM ehr_patients WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
spenders AS (
    SELECT id AS patient_id, healthcare_expenses::DECIMAL(18, 2) AS expenses FROM patients WHERE healthcare_expenses > 0
)
SELECT *, row_number() OVER by_cost AS cost_rank,
       ceil(100 * row_number() OVER by_cost / count(*) OVER ())::INT AS top_percent,
       sum(expenses) OVER by_cost / sum(expenses) OVER () AS cumulative_share
FROM spenders
WINDOW by_cost AS (ORDER BY expenses DESC, patient_id)
