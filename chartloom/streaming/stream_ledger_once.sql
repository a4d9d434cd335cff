SELECT id, line_no, claimid, patientid, txn_type, fromdate, amount, payments,
       count(*) OVER (PARTITION BY id) AS deliveries
FROM ehr_claims_transactions
WHERE id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
