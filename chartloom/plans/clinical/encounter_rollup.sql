WITH encounters AS (
    SELECT * FROM ehr_encounters WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
)
SELECT id AS encounter_id, patient, encounterclass, start_time,
       (SELECT count(*) FROM ehr_conditions WHERE encounter = id) AS condition_rows,
       (SELECT count(*) FROM ehr_immunizations WHERE encounter = id) AS immunization_rows,
       (SELECT count(*) FROM ehr_medications WHERE encounter = id) AS medication_rows,
       (SELECT count(*) FROM ehr_observations WHERE encounter = id) AS observation_rows,
       (SELECT count(*) FROM ehr_procedures WHERE encounter = id) AS procedure_rows,
       ((SELECT coalesce(sum(totalcost::DECIMAL(18, 2)), 0) FROM ehr_medications WHERE encounter = id)
        + (SELECT coalesce(sum(base_cost::DECIMAL(18, 2)), 0) FROM ehr_procedures WHERE encounter = id)
        + (SELECT coalesce(sum(base_cost::DECIMAL(18, 2)), 0) FROM ehr_immunizations WHERE encounter = id)
       )::DECIMAL(18, 2) AS treatment_cost
FROM encounters
