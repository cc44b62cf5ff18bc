"""Column expressions for the export's timestamps, flags, labels and coordinates."""
