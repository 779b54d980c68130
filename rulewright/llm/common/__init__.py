"""Shared utilities for corpus operators: array-backed text blocks and packed records for shuffles."""
