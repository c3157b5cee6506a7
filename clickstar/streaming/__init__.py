"""Structured Streaming jobs: inbox cleaner, stage and export ingest, star load."""

#: New files are read whatever their modification time; by default streams pass over those a week older than the newest.
ANY_AGE = "36500d"
