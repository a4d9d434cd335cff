WITH ledger AS (
    SELECT * FROM ehr_claims_transactions QUALIFY id IS NULL OR line_no = min(line_no) OVER (PARTITION BY id)
),
attributed AS (
    SELECT *, (SELECT payer FROM ehr_payer_transitions AS period
               WHERE payer IS NOT NULL AND patient = patientid AND start_date <= fromdate
                 AND (end_date IS NULL OR end_date > fromdate)
               ORDER BY start_date DESC, period.line_no DESC LIMIT 1) AS insurer
    FROM ledger WHERE txn_type = 'CHARGE' AND fromdate IS NOT NULL
)
SELECT coalesce(insurer, 'uncovered') AS payer, year(fromdate)::INT AS calendar_year, count(*) AS charges,
       count(DISTINCT patientid) AS patients, sum(coalesce(amount, 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS charged
FROM attributed
GROUP BY ALL
