"""Jobs that read their input as streams."""
