"""Relational operators over DataFrames: keys, distinct members, joins, reports."""
