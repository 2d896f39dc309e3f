FROM $source_months
