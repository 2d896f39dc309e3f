-- Encounters that meet every requirement of the fact.
SELECT *,
       date_trunc('month', encounter_date)::DATE AS encounter_month,
       strftime(encounter_date, '%Y%m%d')::INT AS encounter_date_key,
       if(discharge_date IS NULL, NULL, greatest(date_diff('day', encounter_date::DATE, discharge_date::DATE), 0))::INT
           AS length_of_stay_days
FROM $attributed_encounters
WHERE encounter_type IS NOT NULL AND encounter_date IS NOT NULL AND specialty_name IS NOT NULL
  AND patient_id IN (SELECT patient_id FROM patients)
  AND department_id IN (SELECT department_id FROM departments WHERE department_name IS NOT NULL)
