SELECT load_date,
       count(DISTINCT encounter_id) FILTER (encounter_date::DATE = load_date) AS inserted_rows,
       count(DISTINCT encounter_id) FILTER (encounter_date::DATE < load_date AND claim_date = load_date)
           AS updated_rows,
       count(DISTINCT encounter_id) AS fact_rows,
       count(billing_id) FILTER (claim_date IS NULL OR claim_date <= load_date) AS total_claims,
       ifnull(sum(allowed_amount) FILTER (claim_date IS NULL OR claim_date <= load_date), 0) AS total_allowed_amount
FROM (VALUES (DATE '2025-12-29'), (DATE '2025-12-30'), (DATE '2025-12-31')) AS days (load_date)
LEFT JOIN $loaded_encounters ON encounter_date::DATE <= load_date
LEFT JOIN billing USING (encounter_id)
GROUP BY load_date
