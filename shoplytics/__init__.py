"""Shopper-behaviour analytics on Spark.

From three tables -- shops, payments and page views -- the library ingests and cleans landed
data, links views to the purchases that follow them, builds user profiles and feature tables,
trains and applies purchase-prediction models, segments users by where they pay, and
recommends each segment's favourite shop to members who have not tried it.

Every job is a composition of DataFrame operations (joins, grouping, windows) or `pyspark.ml`
estimators, so Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
