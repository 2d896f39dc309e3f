WITH cutoffs(refreshed, cutoff) AS (VALUES (false, DATE '2025-01-01'), (true, DATE '2026-02-01')),
known_providers AS (
    SELECT refreshed, provider_id, (
        SELECT specialty_id FROM specialties s WHERE s.specialty_id = p.specialty_id AND specialty_name NOTNULL
    ) AS specialty_id
    FROM (FROM providers UNION ALL BY NAME FROM provider_changes) p JOIN cutoffs ON ifnull(changed_at < cutoff, true)
    QUALIFY row_number() OVER (PARTITION BY cutoff, provider_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
known_claims AS (
    SELECT refreshed, billing_id, encounter_id, claim_amount, allowed_amount
    FROM (FROM billing UNION ALL BY NAME FROM billing_feed)
    JOIN cutoffs ON coalesce(posted_at < cutoff, claim_date < cutoff, true)
    QUALIFY row_number() OVER (PARTITION BY cutoff, billing_id ORDER BY posted_at DESC NULLS LAST, message_id DESC) = 1
),
fresh_loads AS (
    SELECT refreshed, encounter_id, known_providers.provider_id, specialty_id, count(billing_id) AS claims,
           ifnull(sum(claim_amount), 0) AS charged, ifnull(sum(allowed_amount), 0) AS allowed
    FROM encounters JOIN cutoffs ON encounter_date < cutoff
    LEFT JOIN known_providers USING (refreshed, provider_id) LEFT JOIN known_claims USING (refreshed, encounter_id)
    GROUP BY ALL
)
SELECT encounter_id, later.provider_id, ifnull(earlier.specialty_id, later.specialty_id) AS specialty_id,
       later.claims::INT AS claim_count, later.charged AS total_claim_amount, later.allowed AS total_allowed_amount,
       CASE WHEN earlier.refreshed IS NULL THEN 'inserted'
            WHEN earlier.provider_id IS DISTINCT FROM later.provider_id
              OR earlier.specialty_id IS NULL AND later.specialty_id IS NOT NULL
              OR (earlier.claims, earlier.charged, earlier.allowed) <> (later.claims, later.charged, later.allowed)
            THEN 'updated'
            ELSE 'unchanged' END AS load_action
FROM (FROM fresh_loads WHERE refreshed) later LEFT JOIN (FROM fresh_loads WHERE NOT refreshed) earlier USING (encounter_id)
