"""pulsegrid: product-usage analytics on Spark.

Composable DataFrame functions for a shop's clickstream (page views and
unique visitors per category), its product catalog, app-install reports,
a partitioned operation log queried with SQL, crash-issue release
timelines, grouped analysis of business text messages, and streaming
PV/UV feeds.  Every operator is built from Spark's own expressions,
joins, aggregates, windows and Structured Streaming.
"""

__version__ = "0.1.0"
