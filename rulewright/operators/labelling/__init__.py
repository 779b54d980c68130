"""Weak supervision: generate training labels by clustering profiles and letting clusters vote for rule types."""
