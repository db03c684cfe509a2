"""Stay counts aggregated by region, month, year, guest segment and night."""
