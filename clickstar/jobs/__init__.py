"""Ready-made jobs: each takes a Spark session and a folder of source tables."""
