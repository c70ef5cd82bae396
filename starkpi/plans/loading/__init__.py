"""Star schema import and export: full loads, CSV deliveries and exports, databases and the denormalised table."""
