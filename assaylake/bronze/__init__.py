"""Bronze layer: raw ingestion of delivered files and database tables."""
