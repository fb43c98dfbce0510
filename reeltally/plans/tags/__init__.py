"""Tag analytics jobs over the stored tables."""
