WITH texts AS (
    SELECT 'patients' AS table_name, patient_id AS row_id, first_name, last_name, mrn, gender FROM patients
    UNION BY NAME SELECT 'providers' AS table_name, provider_id AS row_id, first_name, last_name, credential
                  FROM providers
    UNION BY NAME SELECT 'provider_changes' AS table_name, change_id AS row_id, first_name, last_name, credential
                  FROM provider_changes
    UNION BY NAME SELECT 'encounters' AS table_name, encounter_id AS row_id, encounter_type FROM encounters
    UNION BY NAME SELECT 'billing' AS table_name, billing_id AS row_id, claim_status FROM billing
    UNION BY NAME SELECT 'billing_feed' AS table_name, message_id AS row_id, claim_status FROM billing_feed
), limits (column_name, longest) AS (
    VALUES ('first_name', 100), ('last_name', 100), ('credential', 20), ('mrn', 20), ('gender', 1),
           ('encounter_type', 50), ('claim_status', 50)
)
SELECT table_name, column_name, row_id, length(content)::INT AS text_length, NULL AS total_amount
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE content)
JOIN limits USING (column_name)
WHERE length(content) > longest
UNION ALL
SELECT 'billing', column_name, encounter_id, NULL, sum(amount)
FROM (UNPIVOT billing ON claim_amount, allowed_amount INTO NAME column_name VALUE amount)
WHERE encounter_id IS NOT NULL
GROUP BY column_name, encounter_id
HAVING abs(sum(amount)) > 9999999999.99
