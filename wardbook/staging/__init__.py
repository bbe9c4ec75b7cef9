"""Transformations for raw rows submitted by hospitals."""
