"""Relational operators over registry DataFrames: filters, joins, labels,
aggregates, nearest-in-time matching, sampling, scaling and data quality."""
