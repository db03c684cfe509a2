"""Storage for results: output folders, quarantine tables, persisted state and scratch space."""
