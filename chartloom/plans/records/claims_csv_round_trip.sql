SELECT line_no, nullif(id, '') AS id, chargeid, nullif(patientid, '') AS patientid, nullif(txn_type, '') AS txn_type,
       amount, fromdate, todate, nullif(procedurecode, '') AS procedurecode, nullif(modifier1, '') AS modifier1,
       nullif(notes, '') AS notes, transferoutid, nullif(transfertype, '') AS transfertype, payments,
       nullif(linenote, '') AS linenote
FROM ehr_claims_transactions
