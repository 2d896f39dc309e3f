-- Discharged inpatient stays, readmitted or not by their timestamps.
SELECT *, encounter_id IN (SELECT encounter_id FROM $stay_returns) AS readmitted
FROM encounters
WHERE encounter_type = 'Inpatient' AND discharge_date IS NOT NULL
