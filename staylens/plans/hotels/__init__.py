"""Reports on hotel records: field repair, change history, duplicate detection and locations."""
