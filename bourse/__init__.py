"""Batch and streaming analytics over daily stock prices, built on Spark.

The package cleans a raw feed of daily price bars, joins it to company
listings, and derives yearly statistics per stock, industry roll-ups, sector
rankings and a family of time-series, data-quality and approximate reports.
Everything is expressed with DataFrame operations so Catalyst plans it.
"""
