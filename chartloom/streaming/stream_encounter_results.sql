SELECT o.line_no, o.patient, o.encounter, o.code, o.obs_value, e.provider,
       (epoch(o.obs_time) - epoch(e.start_time))::BIGINT AS delay_seconds
FROM ehr_observations AS o
JOIN ehr_encounters AS e ON e.id = o.encounter AND e.patient = o.patient
WHERE o.category = 'laboratory' AND o.obs_time BETWEEN e.start_time AND e.start_time + INTERVAL 168 HOURS
QUALIFY e.line_no = min(e.line_no) OVER (PARTITION BY o.line_no)
