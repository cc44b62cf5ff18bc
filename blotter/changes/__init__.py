"""Change data capture (CDC): apply inserts, updates and deletes to the export, its history and its reports."""
