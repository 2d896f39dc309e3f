WITH scores AS (
    SELECT provider_id, specialty_id, count(encounter_id) AS total_encounters,
           count(DISTINCT patient_id) AS unique_patients, count(readmitted) AS inpatient_discharges,
           count(*) FILTER (readmitted) AS readmissions_30d,
           ifnull(sum(total_allowed_amount), 0) AS total_allowed_amount
    FROM providers LEFT JOIN encounters USING (provider_id)
    LEFT JOIN $encounter_measures USING (encounter_id)
    LEFT JOIN (SELECT encounter_id, readmitted FROM $flagged_stays) USING (encounter_id)
    GROUP BY provider_id, specialty_id
)
SELECT *, (rank() OVER (PARTITION BY specialty_id ORDER BY total_allowed_amount DESC))::INT AS revenue_rank
FROM scores
