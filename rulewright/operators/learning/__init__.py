"""Boosted-tree recommender that predicts suitable rule types from a column's metrics."""
