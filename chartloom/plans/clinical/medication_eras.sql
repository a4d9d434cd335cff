WITH reached AS (
    SELECT *, max(coalesce(epoch(stop_time), 'infinity')) OVER (
                  PARTITION BY patient, code ORDER BY start_time, line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM ehr_medications
    WHERE patient IS NOT NULL AND code IS NOT NULL AND start_time IS NOT NULL
      AND (stop_time IS NULL OR stop_time >= start_time)
),
numbered AS (
    SELECT *, sum(IF(epoch(start_time) <= reach + 30 * 86400, 0, 1)) OVER (
                  PARTITION BY patient, code ORDER BY start_time, line_no) AS era
    FROM reached
)
SELECT patient, code, min(start_time) AS era_start,
       IF(bool_or(stop_time IS NULL), NULL, max(stop_time)) AS era_end, count(*) AS prescriptions
FROM numbered
GROUP BY patient, code, era
