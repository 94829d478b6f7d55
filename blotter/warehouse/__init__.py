"""Star schema table definitions, batch and incremental loads, and the reporting model."""
