"""Tests for rulewright."""
