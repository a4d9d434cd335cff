WITH source_rows(resource, line_no, content) AS (
    SELECT 'allergies', line_no, to_json(row(*COLUMNS(* EXCLUDE line_no))) FROM ehr_allergies
    UNION ALL SELECT 'claims_transactions', line_no, to_json(row(*COLUMNS(* EXCLUDE line_no)))
              FROM ehr_claims_transactions
    UNION ALL SELECT 'conditions', line_no, to_json(row(*COLUMNS(* EXCLUDE line_no))) FROM ehr_conditions
    UNION ALL SELECT 'encounters', line_no, to_json(row(*COLUMNS(* EXCLUDE line_no))) FROM ehr_encounters
    UNION ALL SELECT 'immunizations', line_no, to_json(row(*COLUMNS(* EXCLUDE line_no))) FROM ehr_immunizations
    UNION ALL SELECT 'medications', line_no, to_json(row(*COLUMNS(* EXCLUDE line_no))) FROM ehr_medications
    UNION ALL SELECT 'observations', line_no, to_json(row(*COLUMNS(* EXCLUDE line_no))) FROM ehr_observations
    UNION ALL SELECT 'patients', line_no, to_json(row(*COLUMNS(* EXCLUDE line_no))) FROM ehr_patients
    UNION ALL SELECT 'payer_transitions', line_no, to_json(row(*COLUMNS(* EXCLUDE line_no))) FROM ehr_payer_transitions
    UNION ALL SELECT 'procedures', line_no, to_json(row(*COLUMNS(* EXCLUDE line_no))) FROM ehr_procedures
)
SELECT resource, line_no, min(line_no) OVER (PARTITION BY resource, content) AS kept_line_no
FROM source_rows
QUALIFY line_no > kept_line_no
