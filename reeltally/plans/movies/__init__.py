"""Movie and genre analytics jobs that read the stored tables."""
