WITH diagnoses AS (
    SELECT patient_id, count(DISTINCT icd10_code) AS codes
    FROM encounters JOIN encounter_diagnoses USING (encounter_id) JOIN diagnosis_codes USING (diagnosis_id)
    GROUP BY patient_id
)
SELECT patient_id, count(encounter_id) AS encounter_count, count(DISTINCT provider_id) AS provider_count,
       min(encounter_date) AS first_encounter_date, max(encounter_date) AS last_encounter_date,
       last(encounter_type ORDER BY encounter_date, encounter_id) FILTER (encounter_date IS NOT NULL)
           AS last_encounter_type,
       sum(if(encounter_type = 'Inpatient', greatest(discharge_date::DATE - encounter_date::DATE, 0), 0))::BIGINT
           AS inpatient_days,
       ifnull(max(codes), 0) AS distinct_diagnoses, ifnull(sum(total_allowed_amount), 0) AS total_allowed_amount
FROM patients LEFT JOIN encounters USING (patient_id)
LEFT JOIN $encounter_measures USING (encounter_id)
LEFT JOIN diagnoses USING (patient_id)
GROUP BY patient_id
