SELECT 'fact_encounters' AS table_name, count(*) AS row_count FROM $loaded_encounters
UNION ALL SELECT 'bridge_encounter_diagnoses', count(*) FROM $loaded_diagnoses
UNION ALL SELECT 'bridge_encounter_procedures', count(*) FROM $loaded_procedures
