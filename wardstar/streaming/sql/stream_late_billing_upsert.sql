FROM $corrected_totals
