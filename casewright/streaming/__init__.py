"""Structured Streaming jobs.

Late-arriving safety data must not be dropped, so no job sets a watermark and state grows with the data. Keyed
lookups use Spark's state store, and results are written incrementally to Parquet tables, so a micro-batch only scans
historical data when it occasionally compacts a table. Results are independent of arrival order, batch size and
restarts.
"""
