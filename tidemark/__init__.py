"""tidemark: event analytics on raw line tables and streams, built on Spark.

The library turns raw behaviour, access-log, login and order lines into typed
events, ranks the most viewed items and most requested URLs over sliding
event-time windows, detects runs of failed logins, and decides which orders
were paid in time. Every operator is a DataFrame-to-DataFrame function that
Catalyst plans; streaming forms run on Structured Streaming.
"""

__version__ = "0.1.0"
