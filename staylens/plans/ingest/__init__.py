"""Ingestion: load the inputs into typed tables and quarantine rejected records."""
