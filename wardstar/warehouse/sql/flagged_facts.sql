-- Loaded, discharged inpatient stays, readmitted or not by the calendar days of loaded encounters.
WITH loaded AS $loaded_encounters
SELECT stay.encounter_id, stay.specialty_name,
       bool_or(later.encounter_date::DATE - stay.discharge_date::DATE BETWEEN 1 AND 30) AS readmitted
FROM loaded AS stay JOIN loaded AS later USING (patient_id)
WHERE stay.encounter_type = 'Inpatient' AND stay.discharge_date IS NOT NULL
GROUP BY ALL
