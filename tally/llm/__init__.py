"""Operators for preparing text corpora: tokens, duplicates, secrets, quality, archives and packing."""
