WITH claims AS (
    SELECT visit.specialty_name, ifnull(allowed_amount, 0) AS amount, encounter_month,
           date_trunc('month', claim_date)::DATE AS claim_month
    FROM billing JOIN $attributed_encounters AS visit USING (encounter_id)
    LEFT JOIN $loaded_encounters USING (encounter_id)
), entries AS (
    SELECT claim_month AS month_start, specialty_name, amount AS source_amount,
           if(encounter_month IS NULL, amount, 0) AS dropped_amount,
           if(encounter_month IS NULL OR encounter_month = claim_month, 0, amount) AS moved_out_amount
    FROM claims
    UNION ALL BY NAME
    SELECT encounter_month AS month_start, specialty_name,
           if(encounter_month = claim_month, 0, amount) AS moved_in_amount, amount AS star_amount
    FROM claims
    WHERE encounter_month IS NOT NULL
)
SELECT month_start, specialty_name, ifnull(sum(source_amount), 0) AS source_amount,
       ifnull(sum(dropped_amount), 0) AS dropped_amount, ifnull(sum(moved_out_amount), 0) AS moved_out_amount,
       ifnull(sum(moved_in_amount), 0) AS moved_in_amount, ifnull(sum(star_amount), 0) AS star_amount
FROM entries
GROUP BY month_start, specialty_name
