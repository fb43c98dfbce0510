"""Jobs that load, export, update and validate stored tables."""
