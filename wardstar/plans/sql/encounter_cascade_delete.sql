WITH facts AS (
    SELECT encounter_id,
           encounter_id > min(encounter_id) OVER (PARTITION BY patient_id, provider_id, encounter_type, encounter_date)
               AS deleted
    FROM $loaded_encounters
), counts (table_name, rows_before, rows_deleted) AS (
    SELECT 'fact_encounters', count(*), count(*) FILTER (deleted) FROM facts
    UNION ALL SELECT 'bridge_encounter_diagnoses', count(*), count(*) FILTER (deleted)
              FROM facts JOIN $loaded_diagnoses USING (encounter_id)
    UNION ALL SELECT 'bridge_encounter_procedures', count(*), count(*) FILTER (deleted)
              FROM facts JOIN $loaded_procedures USING (encounter_id)
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
