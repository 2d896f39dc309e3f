-- Every provider as last changed.
FROM $provider_records
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY changed_at DESC NULLS LAST) = 1
