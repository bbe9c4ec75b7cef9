"""Language identification from a document's text, markup and host."""
