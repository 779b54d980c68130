"""Corpus deduplication: remove near-duplicate documents and repeated passages."""
