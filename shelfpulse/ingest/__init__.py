"""Jobs that ingest sales files and search API responses into tables."""
