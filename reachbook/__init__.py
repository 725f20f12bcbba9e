"""Marketing attribution and performance reporting as PySpark DataFrame jobs."""
