WITH ledger AS (
    SELECT * FROM ehr_claims_transactions QUALIFY id IS NULL OR line_no = min(line_no) OVER (PARTITION BY id)
)
SELECT claimid, first(patientid ORDER BY line_no) AS patientid,
       sum(coalesce(IF(txn_type = 'CHARGE', amount, 0), 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS charged,
       sum(coalesce(payments, 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS paid,
       sum(coalesce(adjustments, 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS adjusted,
       charged - paid - adjusted AS balance,
       CASE sign(balance) WHEN 1 THEN 'open' WHEN 0 THEN 'settled' ELSE 'overpaid' END AS status,
       min(fromdate) AS opened,
       IF(status = 'open', DATE '2026-01-01' - opened::DATE, NULL)::INT AS days_open
FROM ledger
WHERE claimid IS NOT NULL
GROUP BY claimid
