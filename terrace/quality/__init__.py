"""Data quality checks for constraints the lake doesn't enforce, and audits of excluded data."""
