WITH primary_diagnoses AS (
    FROM encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id)
    WHERE icd10_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY diagnosis_sequence, encounter_diagnosis_id) = 1
)
SELECT icd10_code, count(*) AS inpatient_discharges, count(*) FILTER (readmitted) AS readmissions_30d,
       round(100000 * readmissions_30d // inpatient_discharges * 0.001, 2)::DECIMAL(5, 2) AS readmission_rate_pct
FROM $flagged_stays LEFT JOIN primary_diagnoses USING (encounter_id)
GROUP BY icd10_code
