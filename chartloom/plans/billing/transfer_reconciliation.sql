WITH ledger AS (
    SELECT * FROM ehr_claims_transactions QUALIFY id IS NULL OR line_no = min(line_no) OVER (PARTITION BY id)
),
sides AS (
    SELECT line_no, txn_type, claimid, IF(txn_type = 'TRANSFERIN', transferoutid, chargeid) AS link,
           coalesce(transfers, 0)::DECIMAL(18, 2) AS moved
    FROM ledger WHERE txn_type IN ('TRANSFERIN', 'TRANSFEROUT')
)
SELECT own.line_no, own.txn_type, own.claimid, count(other.line_no) AS partners, min(other.line_no) AS partner_line_no,
       own.moved - arg_min(other.moved, other.line_no) AS difference,
       CASE WHEN partners = 0 THEN 'unmatched' WHEN partners > 1 THEN 'ambiguous'
            WHEN difference <> 0 THEN 'amount_differs' ELSE 'matched' END AS status
FROM sides AS own LEFT JOIN sides AS other ON other.link = own.link AND other.txn_type <> own.txn_type
GROUP BY own.line_no, own.txn_type, own.claimid, own.moved
