-- Encounters whose provider exists and has an existing specialty.
SELECT encounters.*, specialty_id, specialty_name
FROM encounters JOIN providers USING (provider_id) JOIN specialties USING (specialty_id)
