"""Predefined queries that take a Spark session and a data directory and return a DataFrame.

Each runs one job or analysis with its standard parameters and never modifies the data directory.
Jobs that write use a new trial warehouse in the shared scratch directory, initialised from the
data directory's tables, and the query returns the job's stored output.
"""
