"""Jobs that publish to, decode and monitor the topics."""
