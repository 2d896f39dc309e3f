WITH stays AS (FROM encounters WHERE encounter_type = 'Inpatient' AND discharge_date > encounter_date)
SELECT stay.encounter_id, patient_id, stay.encounter_date, stay.discharge_date, count(*) AS overlap_count
FROM stays AS stay JOIN stays AS other USING (patient_id)
WHERE stay.encounter_id <> other.encounter_id
  AND stay.encounter_date < other.discharge_date AND other.encounter_date < stay.discharge_date
GROUP BY ALL
