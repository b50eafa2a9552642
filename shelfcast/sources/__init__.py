"""Sources: stored tables, raw listing pages and exported sales files."""
