"""User analytics jobs over the stored tables."""
