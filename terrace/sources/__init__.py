"""Data sources and sinks: the lake, its landing area, extracts and databases."""
