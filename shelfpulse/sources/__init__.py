"""Readers that load tables, files and API responses into typed DataFrames."""
