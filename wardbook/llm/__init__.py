"""Prepare text corpora for LLM training. Nothing else in wardbook depends on this package."""
