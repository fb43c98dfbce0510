"""Approximate jobs that trade a small, documented error for much lower compute cost."""
