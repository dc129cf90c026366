"""Output sinks: tables with atomic writes, and shared scratch storage."""
