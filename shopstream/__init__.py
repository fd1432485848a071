"""shopstream: a Spark-native real-time shop warehouse.

Raw inputs are an app behaviour log and a database change feed. The package
cleans and splits them, routes change records by configurable rules into fact
streams and dimension tables, joins orders, order lines and payments in event
time, rolls everything up into windowed visitor, product, province and keyword
statistics, and answers the dashboard reports over those statistics.

Every operator is a plain function from DataFrames to DataFrames, so the same
logic serves batch backfills and Structured Streaming jobs.
"""

__version__ = "0.1.0"
