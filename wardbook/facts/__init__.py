"""Transformations of the fact table, which holds one row per hospital stay."""
