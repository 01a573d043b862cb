"""clickpath: e-commerce clickstream analytics on Spark DataFrames.

The library answers an analyst's request against an action log and a user table:
session statistics for a demographic and behavioural cohort, an hour-stratified
sample of sessions, the leading categories and their most active sessions, and
one-step page conversion rates along a target page flow.

Everything is a function from DataFrames to DataFrames built from Spark's built-in
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans partial aggregation.
"""

__version__ = "0.1.0"
