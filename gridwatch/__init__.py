"""gridwatch: monitoring of incidents in the critical sets of an electrical grid, on Spark.

The library reads incidents ("occurrences") from a warehouse, files or a
change feed, cleans them, computes service time and SLA status, keeps the sets
a criticality workbook marks as important, summarises their impact, works out
what changed since the last good run, and turns that into Markdown alerts,
an outbox, delivery receipts and an audit table.
"""

__version__ = "0.1.0"
