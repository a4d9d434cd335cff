WITH encounters AS (
    SELECT * FROM ehr_encounters WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
stays AS (
    SELECT * FROM encounters
    WHERE encounterclass = 'inpatient' AND patient IS NOT NULL AND start_time IS NOT NULL
      AND (stop_time IS NULL OR stop_time >= start_time)
)
SELECT organization, midnight::DATE AS census_date, count(*) AS stays, count(DISTINCT patient) AS patients
FROM stays
JOIN generate_series(TIMESTAMPTZ '2016-01-01 00:00:00+00', TIMESTAMPTZ '2025-12-31 00:00:00+00', INTERVAL 24 HOURS)
     AS days(midnight) ON midnight >= start_time AND midnight < coalesce(stop_time, 'infinity')
WHERE organization IS NOT NULL
GROUP BY ALL
