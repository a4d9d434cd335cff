WITH patients AS (
    SELECT * FROM ehr_patients WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
),
eligible AS (
    SELECT id, calendar_year::INT AS calendar_year, coalesce(county, 'unknown') AS county
    FROM patients, generate_series(2016, 2025) AS years(calendar_year)
    WHERE birthdate < make_date(calendar_year, 1, 1)
      AND (deathdate IS NULL OR deathdate > make_date(calendar_year, 12, 31))
),
doses AS (
    SELECT DISTINCT patient AS id, code, year(given_time)::INT AS calendar_year, true AS given FROM ehr_immunizations
)
SELECT calendar_year, county, code, count(*) AS eligible, count(given) AS vaccinated,
       count(given) / count(*) AS coverage
FROM (SELECT * FROM eligible, (SELECT DISTINCT code FROM ehr_immunizations WHERE code IS NOT NULL))
LEFT JOIN doses USING (id, code, calendar_year)
GROUP BY ALL
