"""End-to-end jobs. Each job takes a SparkSession and the folder holding the registry
tables (and parameters with defaults) and returns a DataFrame."""
