"""Constraint checks and data quality reports."""
