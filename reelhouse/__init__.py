"""reelhouse: batch and streaming analytics for a film and TV title catalogue on Spark.

Raw partner feeds are cleaned with built-in Spark expressions, stored as a Parquet lake
partitioned by release year and month, and published as ranked, top-title and genre
tables plus reports. Every job is a DataFrame plan, so Catalyst and AQE choose the
physical strategy; Python runs only as small Arrow-batched helpers.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
