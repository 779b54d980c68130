"""Exact joins, rankings, medians and graph algorithms that tolerate heavy key skew."""
