"""Input format readers and job output tables."""
