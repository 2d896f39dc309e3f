FROM $source_months
ORDER BY month_start, specialty_name, encounter_type
