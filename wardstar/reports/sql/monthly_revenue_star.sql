SELECT encounter_month AS month_start, specialty_name,
       ifnull(sum(allowed_amount), 0) AS total_allowed_amount, count(billing_id) AS total_claims
FROM $loaded_encounters LEFT JOIN billing USING (encounter_id)
GROUP BY encounter_month, specialty_name
ORDER BY month_start, total_allowed_amount DESC
