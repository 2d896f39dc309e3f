WITH RECURSIVE stays AS (
    FROM encounters WHERE encounter_type = 'Inpatient' AND patient_id IS NOT NULL AND discharge_date >= encounter_date
), successors AS (
    SELECT encounter_id, first(return_id ORDER BY return_date, return_id) AS next_encounter_id
    FROM $stay_returns
    WHERE return_id IN (SELECT encounter_id FROM stays)
    GROUP BY encounter_id
), walks AS (
    SELECT encounter_id, encounter_id AS reached, 0 AS steps FROM stays
    UNION ALL
    SELECT walks.encounter_id, next_encounter_id, steps + 1
    FROM walks JOIN successors ON successors.encounter_id = reached
), ends AS (
    SELECT encounter_id, arg_max(reached, steps) AS last_encounter_id, max(steps) AS readmissions_ahead
    FROM walks
    GROUP BY encounter_id
)
SELECT encounter_id, patient_id, next_encounter_id, last_encounter_id,
       (SELECT discharge_date FROM stays WHERE encounter_id = last_encounter_id) AS last_discharge_date,
       readmissions_ahead
FROM stays JOIN ends USING (encounter_id) LEFT JOIN successors USING (encounter_id)
