SELECT table_name, key[1] AS key_1, key[2] AS key_2, count(*) AS row_count,
       if(list_count(key) < len(key), 'null_key', 'repeated') AS problem
FROM (SELECT 'patients' AS table_name, [patient_id] AS key FROM patients
      UNION ALL SELECT 'providers', [provider_id] FROM providers
      UNION ALL SELECT 'encounters', [encounter_id] FROM encounters
      UNION ALL SELECT 'billing', [billing_id] FROM billing
      UNION ALL SELECT 'billing_feed', [message_id] FROM billing_feed
      UNION ALL SELECT 'provider_changes', [change_id] FROM provider_changes
      UNION ALL SELECT 'encounter_diagnoses', [encounter_id, diagnosis_id] FROM encounter_diagnoses
      UNION ALL SELECT 'encounter_procedures', [encounter_id, procedure_id] FROM encounter_procedures)
GROUP BY table_name, key
HAVING row_count > 1 OR problem = 'null_key'
