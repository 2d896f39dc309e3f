-- Every claim as its newest feed message states it, or else as billed.
SELECT * EXCLUDE (message_id, posted_at)
FROM (FROM billing UNION ALL BY NAME FROM billing_feed)
QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY posted_at DESC NULLS LAST, message_id DESC) = 1
