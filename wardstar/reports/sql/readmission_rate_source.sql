SELECT specialty_name, count(*) AS inpatient_discharges, count(*) FILTER (readmitted) AS readmissions_30d,
       round(100000 * readmissions_30d // inpatient_discharges * 0.001, 2)::DECIMAL(5, 2) AS readmission_rate_pct
FROM $flagged_stays JOIN $attributed_encounters USING (encounter_id)
GROUP BY specialty_name
ORDER BY readmission_rate_pct DESC, inpatient_discharges DESC
