FROM $encounter_measures
