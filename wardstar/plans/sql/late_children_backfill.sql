FROM $monthly_control_totals
