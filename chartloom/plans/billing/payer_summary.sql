WITH visits AS (
    FROM ehr_encounters QUALIFY id IS NULL OR line_no = min(line_no) OVER (PARTITION BY id)
), care AS (
    SELECT payer, 'encounter' AS kind, payer_coverage > 0 IS TRUE AS covered, payer_coverage AS paid, total_claim_cost AS cost
    FROM visits
    UNION ALL SELECT payer, 'medication', payer_coverage > 0 IS TRUE, payer_coverage, totalcost FROM ehr_medications
    UNION ALL SELECT payer, 'procedure', payer_coverage > 0 IS TRUE, 0, 0 FROM ehr_procedures JOIN visits ON encounter = id
    UNION ALL SELECT payer, 'dose', payer_coverage > 0 IS TRUE, 0, 0 FROM ehr_immunizations JOIN visits ON encounter = id
    UNION ALL SELECT payer, 'period', false, 0, 0 FROM ehr_payer_transitions
), periods AS (
    SELECT payer, patient, start_date::TIMESTAMP AS since, least(end_date::TIMESTAMP, TIMESTAMP '2026-01-01') AS till
    FROM ehr_payer_transitions WHERE patient IS NOT NULL
), months AS (
    SELECT DISTINCT payer, patient, unnest(range(date_trunc('month', since), till, INTERVAL 1 MONTH)) FROM periods
    WHERE since < till
)
SELECT payer,
       sum(coalesce(paid, 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS amount_covered,
       sum(coalesce(cost, 0)::DECIMAL(18, 2) - coalesce(paid, 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS amount_uncovered,
       count(*) FILTER (kind = 'encounter' AND covered) AS covered_encounters,
       count(*) FILTER (kind = 'encounter' AND NOT covered) AS uncovered_encounters,
       count(*) FILTER (kind = 'medication' AND covered) AS covered_medications,
       count(*) FILTER (kind = 'medication' AND NOT covered) AS uncovered_medications,
       count(*) FILTER (kind = 'procedure' AND covered) AS covered_procedures,
       count(*) FILTER (kind = 'procedure' AND NOT covered) AS uncovered_procedures,
       count(*) FILTER (kind = 'dose' AND covered) AS covered_immunizations,
       count(*) FILTER (kind = 'dose' AND NOT covered) AS uncovered_immunizations,
       (SELECT count(DISTINCT patient) FROM months WHERE months.payer = care.payer) AS unique_customers,
       (SELECT count(*) FROM months WHERE months.payer = care.payer) AS member_months
FROM care WHERE payer IS NOT NULL GROUP BY payer
