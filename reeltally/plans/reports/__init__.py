"""Jobs that read directly from the topics and write the samples and three standard reports as CSV."""
