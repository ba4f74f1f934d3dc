"""feedlake: set-at-a-time analytics and recommendations for a content platform on Spark.

Every operator takes DataFrames of users, articles (``contents``) and
interactions and answers for all keys at once; the ``plans`` package wires
them to Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
