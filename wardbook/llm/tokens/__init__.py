"""Text encoding and decoding, and compact storage of token ids."""
