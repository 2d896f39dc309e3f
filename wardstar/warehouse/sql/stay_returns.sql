-- Every discharged inpatient stay paired with every encounter of its patient in the 720 hours after it.
SELECT stay.encounter_id, later.encounter_id AS return_id, later.encounter_type AS return_type,
       later.encounter_date AS return_date
FROM encounters AS stay JOIN encounters AS later USING (patient_id)
WHERE stay.encounter_type = 'Inpatient'
  AND date_diff('microsecond', stay.discharge_date, later.encounter_date) BETWEEN 1 AND 720 * 3600000000
