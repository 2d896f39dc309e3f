-- The roster, without a time, and the change that counts for each provider and time.
FROM (FROM providers UNION ALL BY NAME FROM provider_changes)
QUALIFY row_number() OVER (PARTITION BY provider_id, changed_at ORDER BY change_id DESC) = 1
