"""Column functions built from Spark built-ins: JSON, affinity lists and epoch times."""
