WITH stays AS (
    SELECT specialty_name, year(encounter_date)::SMALLINT AS year, count(discharge_date) AS discharged_stays,
           count(*) - count(discharge_date) AS open_stays, avg(length_of_stay_days) AS mean_days,
           list(length_of_stay_days ORDER BY length_of_stay_days NULLS LAST) AS lengths
    FROM $loaded_encounters
    WHERE encounter_type = 'Inpatient'
    GROUP BY ALL
)
SELECT * EXCLUDE (lengths), lengths[(discharged_stays + 1) // 2] AS median_days,
       lengths[(9 * discharged_stays + 9) // 10] AS p90_days, lengths[discharged_stays] AS max_days
FROM stays
