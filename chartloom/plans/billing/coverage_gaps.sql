WITH periods AS (
    SELECT patient, start_date, coalesce(end_date, 'infinity') AS until FROM ehr_payer_transitions
    WHERE patient IS NOT NULL AND start_date < until
)
SELECT ended.patient, ended.until AS gap_start, min(later.start_date) AS gap_end,
       (epoch(gap_end) - epoch(gap_start)) / 86400 AS gap_days
FROM periods AS ended JOIN periods AS later ON later.patient = ended.patient AND later.until > ended.until
GROUP BY ended.patient, ended.until
HAVING gap_end > gap_start
