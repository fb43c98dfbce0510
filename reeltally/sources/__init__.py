"""I/O for CSV files, topics, tables, scratch space and synthetic data."""
