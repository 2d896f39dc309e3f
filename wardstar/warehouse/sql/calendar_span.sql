-- The first and last day that any row names.
SELECT min(day) AS first_day, max(day) AS last_day
FROM (SELECT unnest([encounter_date, discharge_date])::DATE AS day FROM encounters
      UNION SELECT claim_date FROM billing
      UNION SELECT procedure_date FROM encounter_procedures)
