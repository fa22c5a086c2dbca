"""Batch jobs. Each takes a Spark session and an input location, and returns its result as a DataFrame."""
