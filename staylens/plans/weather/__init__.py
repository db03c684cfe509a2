"""Weather analyses: coverage gaps, revisions, imputation and climate statistics."""
