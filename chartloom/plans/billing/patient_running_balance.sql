WITH ledger AS (
    SELECT * FROM ehr_claims_transactions QUALIFY id IS NULL OR line_no = min(line_no) OVER (PARTITION BY id)
)
SELECT line_no, patientid, row_number() OVER in_time AS entry_no, fromdate,
       coalesce(IF(txn_type = 'CHARGE', amount, 0), 0)::DECIMAL(18, 2)
           - coalesce(payments, 0)::DECIMAL(18, 2) - coalesce(adjustments, 0)::DECIMAL(18, 2) AS net_change,
       (sum(net_change) OVER in_time)::DECIMAL(18, 2) AS balance
FROM ledger
WHERE patientid IS NOT NULL
WINDOW in_time AS (PARTITION BY patientid ORDER BY fromdate NULLS FIRST, line_no)
