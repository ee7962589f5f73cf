"""End-to-end plans: each builds one answer from a warehouse folder of raw tables."""
