"""DataFrame transformations for readings, messages and log rows."""
