"""Column expressions for JSON, base64, points, tiers, dates and text normalization."""
