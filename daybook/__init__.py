"""Daily order analytics on Spark, for a feed with late, duplicate and corrected events."""
