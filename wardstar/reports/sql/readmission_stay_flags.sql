SELECT encounter_id, patient_id, readmitted AS is_readmitted_30d, return_id AS first_return_id,
       return_type AS first_return_type, (return_date::DATE - discharge_date::DATE)::INT AS days_to_return
FROM $flagged_stays LEFT JOIN $stay_returns USING (encounter_id)
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY return_date, return_id) = 1
