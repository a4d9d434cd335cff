WITH given AS (
    SELECT regexp_replace(reasoncode, '\.0$', '') AS condition_code, kind, code, patient, line_no
    FROM (SELECT 'medication' AS kind, reasoncode, code, patient, line_no FROM ehr_medications
          UNION ALL SELECT 'procedure', reasoncode, code, patient, line_no FROM ehr_procedures)
    WHERE patient IS NOT NULL AND code IS NOT NULL AND reasoncode IS NOT NULL
),
treatments AS (
    SELECT condition_code, kind, code, count(DISTINCT patient) AS patients, min(line_no) AS cited_line_no
    FROM given GROUP BY ALL
),
treated AS (SELECT condition_code, kind, count(DISTINCT patient) AS anyhow FROM given GROUP BY ALL)
SELECT condition_code, kind,
       (row_number() OVER (PARTITION BY condition_code, kind ORDER BY patients DESC, code))::INT AS treatment_rank,
       code AS treatment_code, patients, patients / anyhow AS share, cited_line_no
FROM treatments JOIN treated USING (condition_code, kind)
QUALIFY treatment_rank <= 5
