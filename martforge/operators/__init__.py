"""Reusable table operators: filters, joins, aggregates, merges, checks, intervals and graph steps."""
