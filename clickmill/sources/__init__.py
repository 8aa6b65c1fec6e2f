"""Readers and writers for files, catalog tables, exports and databases. All locations are passed as arguments."""
