"""Metrics and aggregations for the sales dashboard."""
