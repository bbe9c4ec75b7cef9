"""Store web pages as WARC records in seekable Zstandard files."""
