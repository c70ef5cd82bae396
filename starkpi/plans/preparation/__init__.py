"""Star schema table preparation: the calendar, priced sales, typed dimensions, weights and samples."""
