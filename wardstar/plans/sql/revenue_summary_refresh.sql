SELECT date_trunc('month', claim_date)::DATE AS month_start, specialty_name,
       count(*) FILTER (NOT corrected) AS claims_before, count(*) FILTER (corrected) AS claims_after,
       ifnull(sum(allowed_amount) FILTER (NOT corrected), 0) AS allowed_before,
       ifnull(sum(allowed_amount) FILTER (corrected), 0) AS allowed_after,
       allowed_after - allowed_before AS allowed_change
FROM (SELECT *, false AS corrected FROM billing UNION ALL BY NAME SELECT *, true AS corrected FROM $current_claims)
JOIN $attributed_encounters USING (encounter_id)
GROUP BY month_start, specialty_name
