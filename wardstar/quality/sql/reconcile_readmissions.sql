SELECT encounter_id, stay.specialty_name, by_time.readmitted AS source_readmitted, by_day.readmitted AS star_readmitted
FROM $flagged_stays AS by_time
JOIN $attributed_encounters AS stay USING (encounter_id)
LEFT JOIN $flagged_facts AS by_day USING (encounter_id)
WHERE by_time.readmitted IS DISTINCT FROM by_day.readmitted
