"""Aircraft proximity analytics on Spark.

Detects encounters (two aircraft within 1 km and 1,000 ft in the same
second, away from airports) in ADS-B minute snapshots, and answers the map's
questions about the stored encounters. Every operator is a function from
DataFrames to DataFrames built from Spark's own operators.
"""

__all__ = ["config", "schemas"]
