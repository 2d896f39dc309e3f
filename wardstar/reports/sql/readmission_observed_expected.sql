WITH stays AS (
    SELECT specialty_name, readmitted,
           year(discharge_date) - year(date_of_birth)
               - (strftime(date_of_birth, '%m-%d') > strftime(discharge_date, '%m-%d'))::INT AS age
    FROM $flagged_stays JOIN providers USING (provider_id) JOIN specialties USING (specialty_id)
    LEFT JOIN patients USING (patient_id)
), rated AS (
    SELECT *, avg(readmitted::INT) OVER (PARTITION BY label) AS peer_rate
    FROM stays LEFT JOIN $age_groups ON age BETWEEN youngest AND oldest
)
SELECT specialty_name, count(*) AS inpatient_discharges, count(*) FILTER (readmitted) AS observed_readmissions,
       sum(peer_rate) AS expected_readmissions,
       observed_readmissions / nullif(expected_readmissions, 0) AS observed_to_expected
FROM rated
GROUP BY specialty_name
