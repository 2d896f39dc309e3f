SELECT DISTINCT message_id, billing_id, encounter_id, claim_amount, allowed_amount, posted_at,
       CASE WHEN length(claim_status) > 50 THEN 'status_too_long'
            WHEN encounter_id IS NULL THEN 'no_encounter'
            WHEN encounter_id NOT IN (SELECT encounter_id FROM encounters) THEN 'unknown_encounter'
            ELSE 'accepted' END AS outcome
FROM billing_feed
