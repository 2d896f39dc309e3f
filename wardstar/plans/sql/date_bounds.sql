FROM $calendar_span
