WITH encounters AS (
    SELECT * FROM ehr_encounters WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
stays AS (
    SELECT * FROM encounters
    WHERE encounterclass = 'inpatient' AND patient IS NOT NULL AND start_time IS NOT NULL
      AND (stop_time IS NULL OR stop_time >= start_time)
)
SELECT s.id AS encounter_id, s.patient, s.organization, s.stop_time AS discharged, n.id AS next_encounter_id,
       (epoch(n.start_time) - epoch(s.stop_time))::BIGINT AS gap_seconds,
       coalesce(gap_seconds <= 2592000, false) AS readmitted
FROM stays AS s
LEFT JOIN stays AS n ON n.patient = s.patient AND n.start_time > s.stop_time
WHERE s.stop_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY n.start_time, n.id) = 1
