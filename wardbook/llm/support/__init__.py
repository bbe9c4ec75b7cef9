"""Shared utilities for the corpus operators: batch processing, training samples and file I/O."""
