-- The records that differ from the one before, with the interval in which each was valid.
WITH effective AS (
    SELECT *, to_json((first_name, last_name, credential, specialty_id, department_id))::VARCHAR AS state
    FROM $provider_records
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY provider_id ORDER BY changed_at NULLS FIRST)
)
SELECT provider_id, (row_number() OVER history)::INT AS version_no,
       first_name, last_name, credential, specialty_id, department_id,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM effective
WINDOW history AS (PARTITION BY provider_id ORDER BY changed_at NULLS FIRST)
