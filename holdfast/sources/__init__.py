"""Data I/O: explicit schemas, input tables, CSV import and export, and published tables."""
