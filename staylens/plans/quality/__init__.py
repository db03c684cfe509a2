"""Data-quality reports: input profiles, records the summary drops and suspect records it counts."""
