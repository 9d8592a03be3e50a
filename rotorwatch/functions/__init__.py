"""Column expression helpers. Each function builds a `Column` without reading any data."""
