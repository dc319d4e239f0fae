"""Column expressions for text, CSV and JSON fields, route strings and seeded sampling."""
