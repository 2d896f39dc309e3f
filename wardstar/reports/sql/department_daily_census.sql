WITH nights AS (
    SELECT department_id, capacity,
           unnest((SELECT generate_series(min(encounter_date)::DATE, max(encounter_date)::DATE, INTERVAL 1 DAY)
                   FROM encounters))::DATE AS census_date
    FROM departments
), stays AS (
    SELECT department_id, encounter_date::DATE AS first_day, discharge_date::DATE AS last_day
    FROM encounters
    WHERE encounter_type = 'Inpatient'
)
SELECT department_id, census_date,
       count(*) FILTER (first_day = census_date) AS admissions,
       count(*) FILTER (first_day <= census_date AND (last_day IS NULL OR last_day > census_date)) AS occupied_beds,
       count(*) FILTER (first_day <= census_date AND last_day IS NULL) AS open_stays,
       if(capacity > 0, 100 * occupied_beds / capacity, NULL) AS occupancy_pct
FROM nights LEFT JOIN stays USING (department_id)
GROUP BY department_id, capacity, census_date
