WITH visits AS (
    SELECT *, greatest(encounter_date, discharge_date) AS ended,
           max(greatest(encounter_date, discharge_date)) OVER (
               PARTITION BY patient_id ORDER BY encounter_date, encounter_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS cared_until
    FROM encounters JOIN $encounter_measures USING (encounter_id)
    WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
), numbered AS (
    SELECT *, (count(*) FILTER (cared_until IS NULL OR encounter_date > cared_until + INTERVAL 720 HOUR)
                   OVER (PARTITION BY patient_id ORDER BY encounter_date))::INT AS episode_no
    FROM visits
)
SELECT patient_id, episode_no, min(encounter_date) AS episode_start, max(ended) AS episode_end,
       count(*) AS encounter_count, count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_count,
       sum(total_allowed_amount) AS total_allowed_amount
FROM numbered
GROUP BY patient_id, episode_no
