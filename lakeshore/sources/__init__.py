"""Sources: the raw extracts, CSV files and landing checks."""
