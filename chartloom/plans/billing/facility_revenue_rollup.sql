WITH ledger AS (
    SELECT * FROM ehr_claims_transactions QUALIFY id IS NULL OR line_no = min(line_no) OVER (PARTITION BY id)
)
SELECT CASE grouping(placeofservice, providerid, calendar_year)
            WHEN 0 THEN 'year' WHEN 1 THEN 'provider' WHEN 3 THEN 'facility' ELSE 'all' END AS total_level,
       placeofservice, providerid, calendar_year, count(DISTINCT claimid) AS claims,
       sum(coalesce(IF(txn_type = 'CHARGE', amount, 0), 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS charged,
       sum(coalesce(payments, 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS paid,
       paid::DOUBLE / nullif(charged, 0)::DOUBLE AS collection_rate
FROM (SELECT *, year(fromdate)::INT AS calendar_year FROM ledger)
GROUP BY ROLLUP (placeofservice, providerid, calendar_year)
HAVING count(*) > 0
