"""Batch and streaming jobs for delimited product catalogs and loose vote records.

The package turns raw delivered text lines into typed tables, joins and
co-groups them, screens rows against whole-table aggregates, conforms loose
name-to-value records to a schema, and writes delimited reports.  Every
operator is a function from DataFrames to DataFrames built on Spark's
built-in expressions, so Catalyst plans it and it runs unchanged on a laptop
or a cluster.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
