WITH periods AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period_level
    FROM $loaded_encounters JOIN $encounter_measures USING (encounter_id)
)
SELECT period_level, date_trunc(nullif(period_level, 'all'), encounter_date)::DATE AS period_start, specialty_name,
       count(*) AS total_encounters, count(DISTINCT patient_id) AS unique_patients,
       sum(claim_count)::BIGINT AS total_claims, sum(total_allowed_amount) AS total_allowed_amount
FROM periods
GROUP BY period_level, period_start, ROLLUP (specialty_name)
